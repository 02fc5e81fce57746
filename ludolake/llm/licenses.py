"""License notice detection with a trained paragraph classifier.

A multinomial logistic regression on binary unigram and bigram features labels each paragraph with a
license family or `unknown`. It is trained on standard notices augmented with word dropout, hard
negatives, and a bounded sample of corpus paragraphs. A temperature and an offset for `unknown` are
tuned to minimize log loss on held-out examples. Each family that is more likely than `unknown` is
then confirmed only if the paragraph matches one of its templates, so a dual-license notice yields
both licenses.

The fitted weights are embedded as literals, so the scan is one projection of Spark expressions.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.expressions import collection_literal
from ludolake.llm import license_notices as notices
from ludolake.llm.expressions import let, text_or_empty, with_struct_fields
from ludolake.sources.storage import materialize, release_materialized

UNKNOWN, RESERVED = "unknown", "proprietary"
LICENSE_FAMILIES = (UNKNOWN, *sorted({*notices.NAMES, *notices.CLAUSES}))

# A paragraph ends before a blank line or a line such as `Name: value`. It also ends after a line
# that ends a sentence or is too long to have been wrapped, unless the next starts in lowercase.
# Leading comment markers are ignored.
_LINE_PREFIX_PATTERN = r"[ \t\r#*/]*+"
PARAGRAPH_BREAK_PATTERN = (
    rf"\n(?:(?={_LINE_PREFIX_PATTERN}(?:\n|[\w-]++:\s))"
    rf"|(?:(?<=[.!?][ \r]?\n)|(?<=[^\n]{{100}}\n))(?!{_LINE_PREFIX_PATTERN}\p{{Ll}}))"
)

# Applied in order to a lowercased paragraph. Negated clauses, license field variants and version
# numbers are each replaced with a placeholder token.
_NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (
        r"(?:\bnot|n't|\bnever|\bno longer)\s++(?:\w++\s++){0,2}?"
        r"(?:under|covered|governed|subject)\b"
        r"(?:(?!\sbut\s)[^,;.]|\.(?=[0-9]))*+",
        " denied ",
    ),
    (r"(?:\bnot|n't)\s++[\w.-]+?[ -]licensed\b", " denied "),
    (r"""license(?:-identifier)?["']? ?[:=]|@license""", " licensefield "),
    (r"cc0", "cczero"),
    (
        r"(?:v(?:ersion)?\.? ?|(?<=[a-z-])|(?<![0-9.])(?=[0-9]\.[0-9]))[0-9](?:\.[0-9])?(?![0-9])",
        " versionnumber ",
    ),
)
_WORD_PATTERN = r"(?<![a-z])(?!the(?![a-z]))[a-z]+"
_STOP_WORDS = frozenset(
    "a an and any are as at be by can for her if in into is it may me no not of on one or she that "
    "this to was with you".split()
)
_NUM_VARIANTS = 5
_SENTENCE_WEIGHT = 3
_DROPOUT_MODULUS = 8
_HOLDOUT_MODULUS = 5
_CALIBRATION_GRID = list(
    product((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0), (-2.0, -1.0, 0.0, 1.0, 2.0))
)


def notice_words(wording: str) -> list[str]:
    """Normalize and tokenize a paragraph for classification and template matching."""
    wording = wording.lower()
    for pattern, replacement in _NORMALIZATION_RULES:
        wording = re.sub(pattern, replacement, wording, flags=re.ASCII)
    return re.findall(_WORD_PATTERN, wording)


def _word_bigrams(words: Sequence[str]) -> list[str]:
    return list(map(" ".join, pairwise(words)))


def templates(family: str) -> list[list[str]]:
    """Return the bigrams of each of a family's templates, using unigrams for single-word spans."""
    short_forms = product(notices.SHORT_TEMPLATES, notices.IDENTIFIERS.get(family, ()))
    texts = [*notices.NAMES.get(family, ()), *notices.CLAUSES.get(family, ())]
    texts += [template.format(identifier) for template, identifier in short_forms]
    tokenized = (map(notice_words, text.split(notices.GAP)) for text in texts)
    return [
        sorted({ngram for span in spans for ngram in _word_bigrams(span) or span})
        for spans in tokenized
    ]


def _expand_phrasings(
    names: Mapping[str, Sequence[str]], phrasings: Sequence[str]
) -> list[tuple[str, str]]:
    return [
        (family, phrasing.format(name))
        for family, family_names in names.items()
        for name, phrasing in product(family_names, phrasings)
    ]


def _dual_license_examples(
    names: Mapping[str, Sequence[str]], phrasing: str
) -> list[tuple[str, str]]:
    """Pair each family with another in a dual-license notice, emitting one example per label."""
    families = list(names)
    return [
        (family, phrasing.format(names[first][0], names[second][0]))
        for first, second in zip(families, families[4:] + families[:4])
        for family in (first, second)
    ]


def _training_examples() -> list[tuple[str, str]]:
    sentences = _expand_phrasings(
        notices.CLAUSES | {UNKNOWN: notices.HARD_NEGATIVES + notices.DECOYS}, ["{}"]
    )
    return [
        *_expand_phrasings(notices.NAMES, notices.PHRASINGS),
        *_expand_phrasings(notices.IDENTIFIERS, notices.SHORT_PHRASINGS),
        *_dual_license_examples(notices.NAMES, notices.DUAL_LICENSE_PHRASING),
        *_dual_license_examples(
            notices.IDENTIFIERS, notices.SHORT_DUAL_LICENSE_PHRASING
        ),
        *sentences * _SENTENCE_WEIGHT,
    ]


def _held_out_examples() -> list[tuple[str, str]]:
    return [
        *_expand_phrasings(notices.NAMES, notices.HELD_OUT_PHRASINGS),
        *_expand_phrasings(notices.IDENTIFIERS, notices.HELD_OUT_SHORT_PHRASINGS),
        *_expand_phrasings({UNKNOWN: notices.HELD_OUT_HARD_NEGATIVES}, ["{}"])
        * _SENTENCE_WEIGHT,
    ]


@cache
def _build_vocabulary() -> list[str]:
    """Return the training unigrams and bigrams, excluding those made up only of stop words."""
    tokenized = (notice_words(text) for _, text in _training_examples())
    ngrams = {ngram for words in tokenized for ngram in words + _word_bigrams(words)}
    return sorted(
        ngram for ngram in ngrams if not _STOP_WORDS.issuperset(ngram.split())
    )


def _words(paragraph: Column) -> Column:
    paragraph = F.lower(paragraph)
    for pattern, replacement in _NORMALIZATION_RULES:
        paragraph = F.regexp_replace(paragraph, pattern, replacement)
    return F.regexp_extract_all(paragraph, F.lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.transform(
        F.slice(words, 1, count), lambda word, i: F.concat_ws(" ", word, words[i + 1])
    )


def _extract_features(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct in-vocabulary n-grams. Bigrams are built only if a unigram matches."""

    def filter_to_vocabulary(ngrams: Column) -> Column:
        return F.array_distinct(F.filter(ngrams, lambda ngram: ngram.isin(*vocabulary)))

    return let(
        filter_to_vocabulary(words),
        lambda unigrams: F.when(
            F.size(unigrams) > 0,
            F.concat(unigrams, filter_to_vocabulary(_bigrams(words))),
        ).otherwise(unigrams),
    )


def _ngrams(words: Column) -> Column:
    return F.concat(words, _bigrams(words))


def _template_similarity(ngrams: Column, template_ngrams: Column) -> Column:
    """Return the highest fraction of any one template's n-grams found in the paragraph."""
    return F.array_max(
        F.transform(
            template_ngrams,
            lambda template: F.size(F.array_intersect(ngrams, template))
            / F.size(template),
        )
    )


def _softmax(logits: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(values, lambda x: x / total)

    exp_logits = let(
        logits,
        lambda values: F.transform(values, lambda x: F.exp(x - F.array_max(values))),
    )
    return let(exp_logits, normalize)


@dataclass(frozen=True)
class LicenseClassifier:
    """Linear classifier with n-gram weights and an intercept for each of `LICENSE_FAMILIES`."""

    vocabulary: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    min_probability: float = 0.5
    min_similarity: float = 0.75

    def logits(self, features: Column) -> Column:
        """Compute one logit per family from an array of in-vocabulary n-grams."""
        vocabulary = collection_literal(list(self.vocabulary), "array<string>")
        weights = collection_literal(self.weights, "array<array<double>>")

        def add_weights(acc: Column, ngram: Column) -> Column:
            ngram_weights = F.element_at(
                weights, F.array_position(vocabulary, ngram).cast("int")
            )
            return F.zip_with(acc, ngram_weights, lambda total, weight: total + weight)

        return F.aggregate(
            features, collection_literal(self.intercepts, "array<double>"), add_weights
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Detect licenses in each document, adding or replacing the following columns.

        - `findings`: for each paragraph not predicted `unknown`, the most likely `family` and any
          other confirmed families, in order of mention. Each finding includes the zero-based
          `paragraph` index, the `probability` relative to `unknown`, the template `similarity` and
          a `confirmed` flag.
        - `licenses`: the distinct confirmed families, sorted.
        - `license` and `probability`: the first confirmed license grant, since license texts often
          mention other licenses later. An all-rights-reserved notice is used only if there is no
          grant, since many open licenses begin with one. `license` defaults to `unknown`.

        Ties are broken in favor of `unknown`, then by family name. Null and empty texts have no
        findings. Every paragraph is scored regardless of text length, and duplicate rows get the
        same result. Empty input returns an empty DataFrame. No shuffle is required.
        """

        def summarize_findings(findings: Column) -> Column:
            confirmed = F.filter(findings, lambda finding: finding["confirmed"])
            licenses = F.array_sort(F.array_distinct(confirmed["family"]))
            grants = F.filter(confirmed, lambda finding: finding["family"] != RESERVED)
            primary_finding = F.get(F.concat(grants, confirmed), 0)
            return F.struct(
                findings.alias("findings"),
                licenses.alias("licenses"),
                F.coalesce(primary_finding["family"], F.lit(UNKNOWN)).alias("license"),
                primary_finding["probability"].alias("probability"),
            )

        def scan_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
            return let(
                _words(paragraph), lambda words: self._findings(words, paragraph_index)
            )

        paragraphs = F.split(text_or_empty(), PARAGRAPH_BREAK_PATTERN)
        findings = F.flatten(F.array_compact(F.transform(paragraphs, scan_paragraph)))
        return with_struct_fields(documents, let(findings, summarize_findings))

    def _findings(self, words: Column, paragraph_index: Column) -> Column:
        """Return the findings for one paragraph, or null if there are none."""
        all_templates = collection_literal(
            list(map(templates, LICENSE_FAMILIES)), "array<array<array<string>>>"
        )

        def build_finding(family: Column, similarity: Column) -> Column:
            probability = 1 / (1 + F.exp(family["against"]))
            confirmed = (probability >= self.min_probability) & (
                similarity >= self.min_similarity
            )
            return F.struct(
                paragraph_index.alias("paragraph"),
                collection_literal(LICENSE_FAMILIES, "array<string>")[
                    family["at"]
                ].alias("family"),
                probability.alias("probability"),
                similarity.alias("similarity"),
                confirmed.alias("confirmed"),
            )

        def match_templates(ngrams: Column, family: Column) -> Column:
            def find_match_end(template: Column) -> Column:
                positions = F.transform(
                    template, lambda ngram: F.array_position(ngrams, ngram) - 1
                )
                is_match = (
                    _template_similarity(ngrams, F.array(template))
                    >= self.min_similarity
                )
                return F.when(
                    is_match,
                    F.array_max(
                        F.transform(positions, lambda pos: pos % F.size(words))
                    ),
                )

            family_templates = all_templates[family["at"]]
            finding = let(
                _template_similarity(ngrams, family_templates),
                lambda score: build_finding(family, score),
            )
            return F.struct(
                F.array_min(F.transform(family_templates, find_match_end)),
                finding.alias("finding"),
            )

        def verify_candidates(logits: Column) -> Column:
            def build_candidate(logit: Column, index: Column) -> Column:
                return F.struct((logits[0] - logit).alias("against"), index.alias("at"))

            candidates = F.sort_array(
                F.filter(
                    F.transform(logits, build_candidate),
                    lambda family: family["against"] < 0,
                )
            )
            matches = let(
                _ngrams(words),
                lambda ngrams: F.transform(
                    candidates, lambda family: match_templates(ngrams, family)
                ),
            )
            selected = F.filter(
                matches, lambda match, rank: (rank == 0) | match["finding"]["confirmed"]
            )
            return F.when(
                F.array_max(logits) > logits[0], F.sort_array(selected)["finding"]
            )

        return let(
            self.logits(_extract_features(words, self.vocabulary)), verify_candidates
        )


def _sample_background_paragraphs(
    documents: DataFrame, max_paragraphs: int
) -> DataFrame:
    """Sample and tokenize up to `max_paragraphs` corpus paragraphs that resemble no template."""
    fraction = max_paragraphs / max(documents.count(), 1)
    sample_df = documents.filter(
        F.pmod(F.xxhash64(text_or_empty()), 1 << 40) < fraction * (1 << 40)
    )
    sample_df = sample_df.select(
        F.explode(F.split(text_or_empty(), PARAGRAPH_BREAK_PATTERN)).alias("paragraph")
    )
    sample_df = (
        sample_df.distinct().orderBy(F.xxhash64("paragraph")).limit(max_paragraphs)
    )
    all_templates = collection_literal(
        sum(map(templates, LICENSE_FAMILIES), []), "array<array<string>>"
    )
    words = _words(F.col("paragraph"))
    features = let(words, lambda tokens: _extract_features(tokens, _build_vocabulary()))
    similarity = let(
        features,
        lambda ngrams: F.when(
            F.size(ngrams) > 0, _template_similarity(ngrams, all_templates)
        ),
    )
    is_held_out = F.pmod(F.xxhash64("paragraph"), _HOLDOUT_MODULUS) == 0
    return sample_df.filter(F.coalesce(similarity, F.lit(0)) < 0.5).select(
        F.lit(0).alias("label"), words.alias("words"), is_held_out.alias("held_out")
    )


def _build_training_set(documents: DataFrame, background_paragraphs: int) -> DataFrame:
    examples = [
        {
            "label": LICENSE_FAMILIES.index(family),
            "words": notice_words(text),
            "held_out": is_held_out,
        }
        for is_held_out, split in (
            (False, _training_examples()),
            (True, _held_out_examples()),
        )
        for family, text in split
    ]
    examples = collection_literal(
        examples, "array<struct<label: int, words: array<string>, held_out: boolean>>"
    )
    variants = documents.sparkSession.range(0, _NUM_VARIANTS, 1, 1).select(
        "id", F.posexplode(examples)
    )
    is_original = F.col("id") == 0
    words_after_dropout = F.filter(
        "col.words",
        lambda _, i: is_original
        | (F.pmod(F.xxhash64("id", "pos", i), _DROPOUT_MODULUS) > 0),
    )
    df = variants.filter(is_original | ~F.col("col.held_out"))
    df = df.select("col.label", words_after_dropout.alias("words"), "col.held_out")
    df = df.unionByName(_sample_background_paragraphs(documents, background_paragraphs))
    ngrams = let(
        F.col("words"), lambda words: _extract_features(words, _build_vocabulary())
    )
    return materialize(df.select("label", ngrams.alias("grams"), "held_out"), "notices")


def _calibrate_classifier(
    classifier: LicenseClassifier, held_out_df: DataFrame
) -> LicenseClassifier:
    grid = [
        {"temperature": temperature, "offset": offset}
        for temperature, offset in _CALIBRATION_GRID
    ]
    scored_df = held_out_df.select(
        "label", classifier.logits(F.col("grams")).alias("logits")
    )
    grid = collection_literal(
        grid, "array<struct<temperature: double, offset: double>>"
    )
    trials = scored_df.select("*", F.inline(grid))
    offset = F.col("offset")
    scaled_logits = F.transform(
        "logits",
        lambda logit, i: logit / F.col("temperature")
        + F.when(i == 0, offset).otherwise(0),
    )
    loss = F.avg(
        -F.log(F.greatest(_softmax(scaled_logits)[F.col("label")], F.lit(math.ulp(0))))
    )
    _, temperature, offset = min(
        (row.loss, row.temperature, row.offset)
        for row in trials.groupBy("temperature", "offset")
        .agg(loss.alias("loss"))
        .collect()
    )
    intercepts = [intercept / temperature for intercept in classifier.intercepts]
    return replace(
        classifier,
        weights=[
            [round(weight / temperature, 4) for weight in row]
            for row in classifier.weights
        ],
        intercepts=[intercepts[0] + offset, *intercepts[1:]],
    )


def train_classifier(
    documents: DataFrame, background_paragraphs: int = 2000
) -> LicenseClassifier:
    """Train and calibrate a license classifier.

    Up to `background_paragraphs` paragraphs are sampled from `documents` by text hash and labeled
    `unknown`. If the corpus is empty, only the built-in examples are used.
    """
    vocabulary = _build_vocabulary()
    examples = _build_training_set(documents, background_paragraphs)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-3, standardization=False, maxIter=30
    )
    model = regression.fit(
        vectorizer.transform(examples.filter(~F.col("held_out")).coalesce(1))
    )
    weights = model.coefficientMatrix.toArray().T
    intercepts = model.interceptVector.toArray()
    classifier = LicenseClassifier(vocabulary, weights.tolist(), intercepts.tolist())
    calibrated = _calibrate_classifier(classifier, examples.filter("held_out"))
    release_materialized(examples)
    return calibrated
