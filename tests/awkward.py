"""A small synthetic test dataset consisting mostly of edge cases.

The data is skewed: one game accounts for a third of the records and reviews. It includes ties,
duplicates, late-arriving rows, a missing run date, a run with only null IDs, and deliberately
malformed JSON and landing lines.
"""

import json
import random
from datetime import timedelta

from ludolake import presets
from tests.support import at, day, record

SKEWED_APPID = 5

TITLES = [
    "Plain",
    "",
    None,
    'It\'s "odd"\nindeed',
    "é" * 200,
    "x" * 256,
    "😀" * 255,
    "{None}",
    "a\\x",
]
STUDIOS = [
    "Acme",
    " acme ",
    "ACME",
    "Bolt, Ltd.",
    "",
    " ",
    None,
    "Éclair",
    "éclair",
    "Zed",
    "工房",
    "\tZed",
]
GENRES = [
    "Action",
    "Action, Indie",
    " Indie ,Action,,Indie",
    "action",
    "",
    None,
    " ,Puzzle",
    "Solo",
]
OWNERS = [
    *presets.OWNER_LABELS[:5],
    presets.OWNER_LABELS[-1],
    None,
    "",
    "0..20,000",
    "0 .. 20,000 ",
]
DISCOUNTS = [
    "0",
    "0",
    "0.0",
    "-0",
    "50",
    "12.5",
    "100",
    "100.0",
    "101",
    "-1",
    "NaN",
    "1e1",
    " 5",
    "5\n",
    "",
    None,
]
PRICES = [
    "0",
    "99",
    "499",
    "499.50",
    "1999",
    "-5",
    "free",
    "",
    "4,99",
    "٥",
    None,
    "9" * 12,
]
LANGUAGES = [
    "English",
    "English, French",
    "French,English,English",
    "Spanish - Spain, Spanish - Latin America",
    "Spanish",
    "english, EN, Ukrainian, Ukrainian",
    "English,,",
    ",,",
    "English, ",
    ",English",
    "\tEnglish\r\n",
    "\u00a0English",
    "\u212aorean, KOREAN",
    "",
    None,
    ", ".join(presets.LANGUAGE_CODES),
]
TAG_NAMES = [
    "Co-op",
    "Co op",
    "co-op",
    "Co_op",
    "2.5D",
    "a`b",
    'say "hi"',
    "仙侠",
    "武侠",
    "😀",
    "\uffee",
    "appid",
    "",
    "Z",
]
MALFORMED_TAGS = [
    None,
    "",
    "[]",
    "{}",
    '{"Z":1',
    '{"Z":1} and more',
    '{"Z":null}',
    '{"Z":0}',
    "7",
    '[{"Z":1}]',
]

MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "<html>",
    '{"appid": 1',
    '{"appid": 1} and more',
    "null",
    '"{}"',
    "{'appid': 1}",
]

LANDING_LINES = [
    "{'appid': 1, 'title': 'plain', 'tags': {'Co-op': 1, 'co-op': 2}, 'languages': 'English,,'},",
    "{'appid': 2, 'title': \"it's\", 'tags': [], 'rating': 7, 'discount': 5}",
    "{'appid': 3, 'title': None, 'mature': True, 'discount': 12.5},",
    "{'appid': 4, 'title': 'a\\xa0b\\U0001f600', 'languages': '\\tFrench\\r\\n'},",
    "{'appid': 5, 'title': 'None, True or \\'False\\'', 'mature': False, 'tags': {'None': None}},",
    "{'appid': 6, 'title': 'C:\\\\xmas \\u200b日本', 'support': {'hours': 3}, 'platforms': ['a']},",
    "{'appid': '7', 'ccu': 1.5, 'positive': 'many', 'title': 12, 'mature': 'yes', 'rating': 7.5},",
    "{'appid': True, 'title': ''},",
    "{'appid': 22490, 'title': 'excluded', 'tags': 'none'},",
    "{'title': 'no id', 'Title': 'other case', 'blank': ''},",
    "{'appid': 8, 'platforms': ('a', 'b'), 'title': 'two' ' parts',},",
    "{'appid': 9, 'title': 'a\\/b'},",
    "{'appid': 10, 'mature': true},",
    "{'appid': 11},,",
    "{'appid': 12}, ",
    "{'appid': 13} trailing",
    "{'appid': 14}, {'appid': 15},",
    "{'appid': 16, 'title': __import__('os').getcwd()},",
    "{'appid': -17, 'ccu': 99999999999999999999999},",
    "{'appid': 18, 'title': 'cut",
    "  {'appid': 19, 'title': 'indented'},",
    '{"appid": 20, "title": null, "mature": false, "tags": {"a": 1}}',
    '{"appid": 21, "title": "a\\/b \\ud83d\\ude00"},',
    '{"appid": 22, "title": None},',
    "[{'appid': 23}]",
    "{1, 2},",
    "{},",
    "None,",
    "},",
    "",
    "   ",
]

SENTENCES = [
    "The story is great!",
    "The PRICE is not good, but the music is beautiful.",
    "Ugly graphics; the controls are bad",
    "Die Grafik ist schön.",
    "Графика СЛАБАЯ",
    "剧情很棒。",
    "don't ask_me 4 x2",
    "!!! ???",
    "",
]


def _make_tags(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_TAGS)
    names = rng.sample(TAG_NAMES, rng.choice([1, 2, 3, 10, 11, 12, 13]))
    return json.dumps(
        {
            name: rng.choice(
                [1, 1, 2, 3, 50, 0, -1, 7, 7, 9, 9, 4, 5, 6, None, 1.5, "8"]
            )
            for name in names
        }
    )


def _fields(rng: random.Random) -> dict:
    return {
        "title": rng.choice(TITLES),
        "developer": rng.choice(STUDIOS),
        "publisher": rng.choice(STUDIOS),
        "genre": rng.choice(GENRES),
        "owners": rng.choice(OWNERS),
        "positive": rng.choice([0, 3, 500, None]),
        "negative": rng.choice([0, 0, 40, None]),
        "playtime": rng.choice([0, 60, 900, None]),
        "ccu": rng.choice([0, 1, 1, 5, 5, 6, 9_000_000, -3, None]),
        "list_price": rng.choice(PRICES),
        "price": rng.choice(PRICES),
        "discount": rng.choice(DISCOUNTS),
        "languages": rng.choice(LANGUAGES),
        "tags": _make_tags(rng),
    }


def _make_game_records(rng: random.Random) -> list[dict]:
    run_days = [run_day for run_day in range(18) if run_day not in (4, 7)]
    clean = {"discount": "0", "owners": presets.OWNER_LABELS[0]}
    fetches = [(7, None, {})] * 3
    for appid in [*range(1, 61), None]:
        fields = _fields(rng)
        for run_day in run_days[
            rng.choice([0, 0, 0, 3, 14]) : rng.choice([16, 16, 16, 9])
        ]:
            updates = _fields(rng)
            fields = {
                name: updates[name] if rng.random() < 0.15 else fields[name]
                for name in fields
            }
            if rng.random() < 0.85 and (appid or run_day not in (1, 9)):
                fetches.append(
                    (run_day, appid, fields | (clean if run_day in (1, 9) else {}))
                )
    for _ in range(len(fetches) // 2):
        run_day = rng.choice(run_days)
        appid = SKEWED_APPID if rng.random() < 0.9 else rng.randrange(1, 61)
        fetches.append(
            (run_day, appid, _fields(rng) | (clean if run_day in (1, 9) else {}))
        )

    rng.shuffle(fetches)
    rows = []
    for record_id, (run_day, appid, fields) in enumerate(fetches):
        row = record(
            record_id,
            run_day,
            appid,
            rng.choice([0, 1, 1.25, 1.5, 13, 23.99, 26]),
            **fields,
        )
        row["arrived_at"] += timedelta(
            hours=rng.choice([0, 0, 0, 1, 1.01, 23, 100, 250, -30])
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def _make_api_record(rng: random.Random, appid: object) -> dict:
    fields = _fields(rng) | {
        "appid": appid,
        "tags": rng.choice([[], {"Co-op": 1, "co-op": 2}]),
    }
    fields |= {
        "owners": rng.choice(OWNERS[:2] + OWNERS[-4:-2]),
        "price": rng.choice(["499", "499", 499, None]),
        "discount": rng.choice([*DISCOUNTS, 5]),
        "ccu": rng.choice([3, 1.5, "3", None]),
        "rating": rng.choice([7, 7.5, "high", None]),
        "platforms": rng.choice([["b", "a"], [], "desktop", None]),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _make_api_responses(rng: random.Random) -> list[dict]:
    rows = []

    def add_responses(
        run_day: int,
        url: str,
        make_body,
        hours: list[float],
        success_rate: float = 0.65,
    ) -> None:
        for _ in range(rng.choice([1, 1, 2, 4])):
            status = 200
            body = json.dumps(make_body(), indent=rng.choice([None, None, 1]))
            if rng.random() > success_rate:
                status = rng.choice([200, 200, 429, 500, None])
                body = (
                    rng.choice(MALFORMED_BODIES)
                    if status == 200
                    else rng.choice([body, None])
                )
            row = {
                "response_id": 10_000 - len(rows),
                "run_date": day(run_day),
                "url": url,
                "fetched_at": at(run_day, rng.choice(hours)),
                "elapsed_ms": rng.choice([5, 900, None]),
                "status": status,
                "body": body,
                "error": None if status else "connection reset",
            }
            rows.extend([row] * rng.choice([1, 1, 1, 2]))

    def make_listing_page() -> dict:
        appids = rng.sample(
            [*range(1, 25), 22490, None, "3", 2.5], rng.choice([0, 8, 14])
        )
        page = {
            str(index): _make_api_record(rng, appid)
            for index, appid in enumerate(appids)
        }
        return page | rng.choice(
            [{}, {"total": 3, "note": '{"appid": 1}', "more": [{"appid": 2}]}]
        )

    listing_prefix = presets.API_URL + presets.LISTING_QUERY
    for run_day in (20, 21):
        for url in [*(f"{listing_prefix}{page}" for page in range(4)), presets.API_URL]:
            add_responses(run_day, url, make_listing_page, [1, 1, 2.5])
        for key in [*range(1, 22), 22490, "007"]:
            appid = rng.choice([key] * 8 + [None, 99])
            hours = [0.5, 1, 3, 7, 7.001, 8.5]
            add_responses(
                run_day,
                f"{presets.DETAIL_PREFIX}{key}",
                lambda: _make_api_record(rng, appid),
                hours,
            )
    add_responses(23, f"{listing_prefix}0", make_listing_page, [1], success_rate=0)
    add_responses(
        24,
        f"{listing_prefix}0",
        lambda: {"1": {"appid": 1}, "2": {}},
        [1],
        success_rate=1,
    )
    add_responses(
        24, f"{presets.DETAIL_PREFIX}1", lambda: {"appid": 1}, [2], success_rate=1
    )
    add_responses(24, f"{presets.DETAIL_PREFIX}2", dict, [2], success_rate=1)
    return rows


def _make_landing_lines(rng: random.Random) -> list[dict]:
    files = {
        (18, "listing"): LANDING_LINES[:2],
        (18, "details"): LANDING_LINES[:6],
        (19, "listing"): ["junk"],
        (20, "listing"): LANDING_LINES * 2,
        (20, "details"): LANDING_LINES * 2,
    }
    rows = [
        {"run_date": day(run_day), "file_kind": kind, "value": value}
        for (run_day, kind), values in files.items()
        for value in values
    ]
    rng.shuffle(rows)
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _make_id_lists() -> list[dict]:
    texts = [
        "[1, None, 2]",
        "[None, 1]",
        "[]",
        "",
        None,
        "3, 3, 999",
        "[007, -4, 5,6, 22490]",
        "[[8], 9\n]",
    ]
    id_lists = [
        (run_day, text)
        for run_day in (20, 21, 23)
        for text in [*texts, str([SKEWED_APPID] * 30)]
    ]
    return [
        {"list_id": list_id, "run_date": day(run_day), "id_text": text}
        for list_id, (run_day, text) in enumerate(id_lists)
    ]


def _make_game_reviews(rng: random.Random) -> list[dict]:
    rows = []
    for review_id in range(400):
        appid = SKEWED_APPID if rng.random() < 1 / 3 else rng.randrange(1, 70)
        created_at = at(
            rng.randrange(-1, 19), rng.choice([0, 1, 1.1, 1.25, 1.4, 13, 23.999])
        )
        for edit_delay in rng.sample(range(4), rng.choice([1, 1, 2, 3])):
            text = " ".join(rng.choices(SENTENCES, k=rng.choice([1, 2, 3])))
            row = {
                "review_id": review_id,
                "appid": appid if rng.random() < 0.95 else appid + 1,
                "created_at": created_at,
                "updated_at": created_at + timedelta(days=edit_delay),
                "arrived_at": created_at + timedelta(days=rng.randrange(12)),
                "language": rng.choice(["English", "German", None]),
                "voted_up": rng.choice([True, True, False, None]),
                "minutes_played": rng.choice([0, 30, 6000, None]),
                "review_text": rng.choice([text, text, text, text.upper(), None]),
            }
            in_negative_spike = row[
                "appid"
            ] == SKEWED_APPID and created_at.date() == day(12)
            rows += [
                row | {"voted_up": False} if in_negative_spike else row
            ] * rng.choice([1, 1, 1, 2])
    return rows


def _make_quality_rules() -> list[dict]:
    rules = [
        ("core", "not_null", "appid", {}),
        ("core", "between", "discount", {"lo": 0.0, "hi": 100.0}),
        ("open", "between", "price", {"mostly": 0.5}),
        ("open", "between", "ccu", {"lo": 0.0, "mostly": 0.9}),
        ("open", "max_length", "title", {"lo": 3.0}),
        ("sets", "in_set", "ccu", {"allowed": ["1", "5", None], "mostly": 0.4}),
        ("sets", "in_set", "owners", {"mostly": 0.0}),
        ("widths", "max_length", "title", {"hi": 255.0, "mostly": 0.9}),
        ("widths", "max_length", "appid", {"hi": 1.5, "mostly": 0.3}),
        ("unknown", "not_null", "release_date", {}),
        ("unknown", "not_null", "APPID", {}),
        ("unknown", "unique", "appid", {}),
    ]
    return [
        {
            "rule_id": rule_id,
            "suite": suite,
            "rule_kind": kind,
            "column_name": name,
            **arguments,
        }
        for rule_id, (suite, kind, name, arguments) in enumerate(rules)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "game_records": _make_game_records(rng),
        "api_responses": _make_api_responses(rng),
        "landing_lines": _make_landing_lines(rng),
        "id_lists": _make_id_lists(),
        "game_reviews": _make_game_reviews(rng),
        "quality_rules": _make_quality_rules(),
    }
