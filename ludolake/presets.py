"""Default settings for the catalogue feed. Every job accepts overrides as arguments."""

API_URL = "https://catalog.example/api"
LISTING_QUERY = "?request=all&page="
DETAIL_QUERY = "?request=appdetails&appid="
DETAIL_PREFIX = API_URL + DETAIL_QUERY

# Listing pages fetched by each daily run.
LISTING_PAGES = range(5)

# Games excluded from detail requests.
EXCLUDED_APPIDS = (22490,)

# Maximum string length of a warehouse column.
COLUMN_WIDTH = 255

# Owner count ranges reported by the API, in ascending order.
OWNER_LABELS = (
    "0 .. 20,000",
    "20,000 .. 50,000",
    "50,000 .. 100,000",
    "100,000 .. 200,000",
    "200,000 .. 500,000",
    "500,000 .. 1,000,000",
    "1,000,000 .. 2,000,000",
    "2,000,000 .. 5,000,000",
    "5,000,000 .. 10,000,000",
    "10,000,000 .. 20,000,000",
    "20,000,000 .. 50,000,000",
    "50,000,000 .. 100,000,000",
    "100,000,000 .. 200,000,000",
    "200,000,000 .. 500,000,000",
)

# Maps the API's language names to ISO 639-1 codes. Regional variants share a code.
LANGUAGE_CODES = {
    "Albanian": "SQ",
    "Arabic": "AR",
    "Bengali": "BN",
    "Bulgarian": "BG",
    "Chinese": "ZH",
    "Croatian": "HR",
    "Czech": "CS",
    "Danish": "DA",
    "Dutch": "NL",
    "English": "EN",
    "Estonian": "ET",
    "Finnish": "FI",
    "French": "FR",
    "German": "DE",
    "Greek": "EL",
    "Hindi": "HI",
    "Hungarian": "HU",
    "Icelandic": "IS",
    "Irish": "GA",
    "Italian": "IT",
    "Japanese": "JA",
    "Javanese": "JV",
    "Kannada": "KN",
    "Korean": "KO",
    "Latvian": "LV",
    "Lithuanian": "LT",
    "Malay": "MS",
    "Marathi": "MR",
    "Norwegian": "NO",
    "Pashto": "PS",
    "Persian": "FA",
    "Polish": "PL",
    "Portuguese": "PT",
    "Portuguese - Brazil": "PT",
    "Portuguese - Portugal": "PT",
    "Punjabi": "PA",
    "Romanian": "RO",
    "Russian": "RU",
    "Simplified Chinese": "ZH",
    "Slovak": "SK",
    "Slovenian": "SL",
    "Spanish": "ES",
    "Spanish - Latin America": "ES",
    "Spanish - Spain": "ES",
    "Swedish": "SV",
    "Tamil": "TA",
    "Telugu": "TE",
    "Thai": "TH",
    "Traditional Chinese": "ZH",
    "Turkish": "TR",
    "Urdu": "UR",
    "Vietnamese": "VI",
}
