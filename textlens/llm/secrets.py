"""Secret scanning: a permissive regex finds candidates and a random forest filters false positives."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Set
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from textlens.llm.corpus import (
    KEY,
    join_findings,
    document_key,
    select_keyed_texts,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.expressions import array_or_empty
from textlens.llm.sequences import merge_spans
from textlens.llm.tasks import make_row_udf
from textlens.sources.files import read_text, write_text

# Matches a value assigned with "=" or ":", or a long run of characters typical of secret keys.
CANDIDATE_PATTERN = re.compile(
    r"""[=:](?!//)[ \t]{0,8}["']?([^\s"',;]{6,})"""
    r"""|(?<![\w+/-])([A-Za-z0-9_+/-]{20,}+={0,2}+)(?![\w"']\w|\w|[ \t]{0,8}[=:])"""
)
CONTEXT_CHARS = 48
# Inputs to feature extraction: the path, the candidate value and its context on the same line.
FINDING_COLUMNS = ("path", "before", "value", "after")

MIN_WORD, MAX_WORD = 3, 12
MAX_DICTIONARY_WORDS = 1_000_000
_CHARACTER_CLASSES = ("lower", "upper", "digit", "other")
# Additive smoothing pseudocount, split evenly between classes, to avoid overfitting to rare cues.
_CUE_SMOOTHING = 4


def frequent_words(
    docs: DataFrame, size: int = 20_000, text_col: str = "text"
) -> list[str]:
    """Return the most frequent words as a corpus-specific dictionary. Ties sort alphabetically."""
    if size > MAX_DICTIONARY_WORDS:
        raise ValueError(f"a dictionary holds at most {MAX_DICTIONARY_WORDS} words")
    words = docs.select(
        explode(split(text_or_empty(text_col), "[^A-Za-z]+")).alias("word")
    )
    word_counts = checkpoint_and_release_shuffles(
        words.filter(octet_length("word").between(MIN_WORD, MAX_WORD))
        .groupBy(lower("word").alias("word"))
        .count()
    )
    # Find the frequency cutoff first so that each task does not send its full local top-k.
    histogram = word_counts.groupBy(col("count").alias("level")).count()
    min_frequency = n_words = 0
    for frequency, n_at_frequency in histogram.orderBy(desc("level")).take(size):
        if n_words < size:
            min_frequency = frequency
            n_words = n_words + n_at_frequency
    top_words = word_counts.filter(col("count") >= min_frequency).orderBy(
        desc("count"), "word"
    )
    return [row.word for row in top_words.take(size)]


def find_candidates(
    docs: DataFrame,
    path_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate: document key, ``start``, ``end`` and ``FINDING_COLUMNS``."""
    key = document_key(id_col, text_col) | {"path": col(path_col)}
    extract_udf = make_row_udf(
        _extract_candidates,
        "array<struct<start: int, end: int, before: string, value: string, after: string>>",
    )
    texts = select_keyed_texts(docs, key, text_col)
    return texts.select(*key, inline(extract_udf(make_valid_utf8("text"))))


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest secret classifier with its dictionary and context ``cues``.

    ``cues`` maps path tokens and neighboring words to their smoothed positive rate in the
    training data (target encoding).
    """

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]
    cues: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_training_rows: int = 20_000,
        n_cues: int = 500,
        n_trees: int = 50,
        max_depth: int = 10,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on labeled findings with ``FINDING_COLUMNS`` and a boolean ``is_secret``.

        Training uses up to ``max_training_rows`` distinct findings, sampled by hash. Rows with a
        null value or label are dropped, and the sample must contain both classes. The ``n_cues``
        most frequent path tokens and neighboring words are target-encoded as cues.
        """
        words = frozenset(word.lower() for word in dictionary if len(word) <= MAX_WORD)
        if len(words) > MAX_DICTIONARY_WORDS:
            raise ValueError(f"a dictionary holds at most {MAX_DICTIONARY_WORDS} words")
        sort_keys = [xxhash64(*FINDING_COLUMNS), *FINDING_COLUMNS, "label"]
        labeled = findings.select(
            *FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
        )
        valid_findings = labeled.dropna(subset=["value", "label"]).distinct()
        sample = checkpoint_and_release_shuffles(
            valid_findings.orderBy(*sort_keys).limit(max_training_rows)
        )
        if sample.select("label").distinct().count() < 2:
            raise ValueError("training needs both true and false findings")

        n = count("*")
        positive_rate = (F.sum("label") + _CUE_SMOOTHING / 2) / (n + _CUE_SMOOTHING)
        cue_stats = (
            sample.withColumn("cue", explode(_extract_cues()))
            .groupBy("cue")
            .agg(positive_rate, n.alias("n"))
        )
        top_cues = cue_stats.filter("n > 2").orderBy(desc("n"), "cue").take(n_cues)
        cue_rates = {cue: rate for cue, rate, _ in top_cues}
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            maxMemoryInMB=64,
            seed=seed,
        )
        features = _build_feature_vector(findings.sparkSession, words, cue_rates)
        return cls(
            classifier.fit(
                checkpoint_and_release_shuffles(sample.select("label", features))
            ),
            words,
            cue_rates,
        )

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row with ``FINDING_COLUMNS`` is a secret."""
        features = _build_feature_vector(
            findings.sparkSession, self.dictionary, self.cues
        )
        model_input = findings.drop("score").select(struct("*").alias("row"), features)
        probability = vector_to_array(col("probability"))[1]
        return self.forest.transform(model_input).select(
            "row.*", probability.alias("score")
        )

    def scan(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        path_col: str = "source",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Classify every candidate in every document, without a shuffle.

        Returns the document key, ``path``, ``start`` and ``end`` in code points, a ``preview``
        truncated to avoid leaking the secret, ``score`` and ``is_secret`` (``score >= threshold``).

        Documents without candidates, including null or empty ones, produce no rows. A null path has
        no tokens, and null ids are preserved. Duplicate rows produce duplicate findings. Long texts
        and values are read in full, empty input gives empty output, and other columns are ignored.
        """
        scored = self.score(find_candidates(docs, path_col, id_col, text_col))
        visible_prefix = expr("left(value, least(length(value) DIV 5, 4))")
        return scored.select(
            *KEY,
            "path",
            "start",
            "end",
            concat(visible_prefix, lit("…")).alias("preview"),
            "score",
            (col("score") >= threshold).alias("is_secret"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scanner to a new directory."""
        self.forest.save(f"{model_dir}/forest")
        metadata = {"dictionary": sorted(self.dictionary), "cues": self.cues}
        write_text(spark, f"{model_dir}/words.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SecretScanner:
        """Load a saved scanner."""
        metadata = json.loads(read_text(spark, f"{model_dir}/words.json"))
        forest = RandomForestClassificationModel.load(f"{model_dir}/forest")
        return cls(forest, frozenset(metadata["dictionary"]), metadata["cues"])


def redact(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = "[SECRET]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``, the spans classified as secrets, and ``redacted_text`` with them masked."""

    def mask_spans(text: str, starts: list[int], ends: list[int]) -> str:
        bounds = [
            0,
            *(offset for span in merge_spans(zip(starts, ends)) for offset in span),
            len(text),
        ]
        return mask.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    spans = sort_array(collect_set(struct("start", "end"))).alias("secrets")
    secrets_by_doc = findings.filter("is_secret").groupBy(*KEY).agg(spans)
    annotated_docs = join_findings(docs, secrets_by_doc, document_key(id_col, text_col))
    text = make_valid_utf8(text_or_empty(text_col))
    return annotated_docs.withColumn("secrets", array_or_empty("secrets")).withColumn(
        "redacted_text",
        make_row_udf(mask_spans, "string")(text, "secrets.start", "secrets.end"),
    )


def dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of characters in ``value`` covered by dictionary words, ignoring case."""
    n_covered = 0
    for token in re.findall(f"[a-z]{{{MIN_WORD},}}", value.lower()):
        word_spans = (
            (start, end)
            for start in range(len(token))
            for end in range(start + MIN_WORD, min(start + MAX_WORD, len(token)) + 1)
            if token[start:end] in dictionary
        )
        n_covered += sum(end - start for start, end in merge_spans(word_spans))
    return n_covered / max(len(value), 1)


def value_features(value: str, dictionary: Set[str]) -> dict[str, float]:
    """Compute a candidate's length, entropy, dictionary coverage and character transition rates."""
    length = len(value)
    n_transitions = max(len(value) - 1, 1)
    transitions = Counter(pairwise(map(_character_class, value)))
    return {
        "length": float(length),
        "entropy": sum(
            n / length * math.log2(length / n) for n in Counter(value).values()
        ),
        "dictionary_coverage": dictionary_coverage(value, dictionary),
        "class_changes": sum(n for (a, b), n in transitions.items() if a != b)
        / n_transitions,
        "predictable_steps": sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value))
        / n_transitions,
        **{
            f"{a}_to_{b}": transitions[a, b] / n_transitions
            for a in _CHARACTER_CLASSES
            for b in _CHARACTER_CLASSES
        },
    }


def cue_features(
    candidate_cues: list[str], cue_rates: Mapping[str, float]
) -> list[float]:
    """Return the min and max positive rate per cue type, or 0.5 for both if no cue is known."""
    features = []
    for prefix in ("path:", "name:", "near:"):
        rates = [
            cue_rates[cue]
            for cue in candidate_cues
            if cue.startswith(prefix) and cue in cue_rates
        ] or [0.5]
        features += [min(rates), max(rates)]
    return features


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _extract_candidates(text: str) -> list[tuple]:
    candidates = []
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
        candidates.append((start, end, before, text[start:end], after))
    return candidates


def _extract_cues() -> Column:
    """Extract a finding's path tokens, the immediately preceding word and other nearby words."""

    def tokenize(column: str) -> Column:
        return array_remove(split(lower(text_or_empty(column)), r"\P{L}+"), "")

    def add_prefix(prefix: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    reversed_before = reverse(tokenize("before"))
    nearby_words = concat(
        F.slice(reversed_before, 2, 2), F.slice(tokenize("after"), 1, 2)
    )
    preceding_word = F.slice(reversed_before, 1, 1)
    return array_distinct(
        concat(
            add_prefix("path", tokenize("path")),
            add_prefix("name", preceding_word),
            add_prefix("near", nearby_words),
        )
    )


def _build_feature_vector(
    spark: SparkSession, dictionary: Set[str], cue_rates: Mapping[str, float]
) -> Column:
    dictionary_bc = spark.sparkContext.broadcast(dictionary)

    def extract_features(value: str, candidate_cues: list[str]) -> list[float]:
        return [
            *value_features(value, dictionary_bc.value).values(),
            *cue_features(candidate_cues, cue_rates),
        ]

    features = make_row_udf(extract_features, "array<double>")(
        text_or_empty("value"), _extract_cues()
    )
    return array_to_vector(features).alias("features")
