"""Token filtering with manually curated stop lists and blocklists.

Each list is embedded in the query plan as a hash set, so filtering needs no shuffle and works on
both batch and streaming DataFrames. Lists with more than ``MAX_LIST_SIZE`` entries, including
suffixed variants, are rejected.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    length,
    lit,
    posexplode_outer,
    when,
)

from textlens.execution import create_local_dataframe
from textlens.functions import text
from textlens.sources.tables import SCHEMAS

ENGLISH, CUSTOM = "english", "custom"
MAX_LIST_SIZE = 250_000

# Standalone Korean function words: conjunctions, pronouns and determiners, detached particles,
# bound nouns, adverbs, and forms of "to be", "to do" and "to become".
KOREAN_FUNCTION_WORDS = """
    그리고 그러나 그런데 그래서 그러므로 따라서 하지만 또는 또한 및 혹은 즉
    나 저 너 우리 저희 그 이 그녀 그들 이것 그것 저것 여기 거기 이런 그런 저런 어떤 모든 각
    은 는 가 을 를 의 에 에서 에게 으로 로 와 과 도 만 부터 까지 보다 처럼
    것 수 등 때 중 뿐 대한 대해 대하여 관한 관해 위한 위해 통해 의한
    좀 더 또 왜 잘 꼭 다 안 못 너무 아주 매우 정말 이미 아직 다시
    이다 입니다 있다 있는 있습니다 없다 없는 하다 하는 한 할 하고 해 합니다 되다 되는 된 됩니다
""".split()
PUNCTUATION = [
    *string.punctuation,
    *"·…“”‘’「」『』《》〈〉",
    "..",
    "!!",
    "!!!",
    "??",
    "???",
    "?!",
]
DEFAULT_STOP_WORDS = (*KOREAN_FUNCTION_WORDS, *string.digits, *PUNCTUATION)


@dataclass(frozen=True)
class StopList:
    """Stop words matched as whole tokens, backed by a table of ``word`` and ``list_name``.

    Matching is case-insensitive. Custom entries also match with one of ``custom_suffixes``
    appended, since tokenization preserves punctuation.
    """

    table: DataFrame
    custom_suffixes: tuple[str, ...] = (".",)

    @classmethod
    def of(cls, spark: SparkSession, custom: Iterable[str] = ()) -> StopList:
        """Combine Spark's English stop words with a custom list of the defaults plus ``custom``."""
        english_words = StopWordsRemover.loadDefaultStopWords("english")
        rows = [(word, ENGLISH) for word in english_words]
        rows += [(word, CUSTOM) for word in (*DEFAULT_STOP_WORDS, *custom)]
        return cls(create_local_dataframe(spark, rows, SCHEMAS["stop_words"]))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> StopList:
        """Read a ``.parquet`` table, or add a text file's lines to the built-in stop words."""
        if path.endswith(".parquet"):
            return cls(spark.read.parquet(path))
        custom_df = (
            spark.read.text(path).toDF("word").withColumn("list_name", lit(CUSTOM))
        )
        return cls(cls.of(spark).table.unionByName(custom_df))

    def only(self, list_name: str) -> StopList:
        """Return a copy filtered to the entries of ``list_name``."""
        return replace(self, table=self.table.filter(col("list_name") == list_name))

    def matches(self) -> DataFrame:
        """Return ``list_name``, lowercased ``word`` and ``token`` for each variant of an entry."""
        word = col("word")
        suffixed = [concat(word, lit(suffix)) for suffix in self.custom_suffixes]
        variants = when(col("list_name") == CUSTOM, array(word, *suffixed))
        entries_df = self.table.select("list_name", text.lowercase(word).alias("word"))
        return entries_df.withColumn("token", explode(variants.otherwise(array(word))))

    def remove_from(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stop words from an array column, preserving token order and duplicates."""
        return df.withColumn(column, text.remove_tokens(column, self._tokens))

    def among(self, df: DataFrame, column: str) -> DataFrame:
        """Keep only the stop words in an array column."""
        return df.withColumn(
            column, array_compact(text.mask_unlisted_tokens(column, self._tokens))
        )

    @cached_property
    def _tokens(self) -> list[str]:
        return _collect_validated_values(self.matches().select("token"), "stop list")


@dataclass(frozen=True)
class Blocklist:
    """Literal substrings used to exclude tokens, backed by a table with a ``fragment`` column."""

    table: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, fragments: Iterable[str] = ()) -> Blocklist:
        """Create a blocklist from the given fragments."""
        return cls(
            create_local_dataframe(spark, zip(fragments), SCHEMAS["blocked_fragments"])
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Blocklist:
        """Read a ``.parquet`` table, or a text file with one fragment per line."""
        if path.endswith(".parquet"):
            return cls(spark.read.parquet(path))
        return cls(spark.read.text(path).toDF("fragment"))

    def fragments(self) -> DataFrame:
        """Return the non-empty fragments without deduplicating them."""
        return self.table.select("fragment").filter(col("fragment") != "")

    def hits(self, tokens_df: DataFrame) -> DataFrame:
        """Return each input row once per blocked ``fragment`` that its ``token`` contains."""
        max_length = self.fragments().agg(F.max(length("fragment"))).first()[0] or 1
        substrings_df = tokens_df.withColumn(
            "fragment", explode(text.substrings(col("token"), max_length))
        )
        return substrings_df.join(self.fragments(), "fragment", "left_semi")

    def remove_from(self, df: DataFrame, column: str) -> DataFrame:
        """Remove tokens containing a blocked fragment from an array column."""
        return df.withColumn(
            column, text.remove_tokens_containing(column, self._fragments)
        )

    @cached_property
    def _fragments(self) -> list[str]:
        return _collect_validated_values(self.fragments(), "blocklist")


def clean_tokens(
    df: DataFrame, stop_list: StopList, column: str = "title"
) -> DataFrame:
    """Tokenize a text column into a lowercase ``tokens`` array with stop words removed."""
    return stop_list.remove_from(df.withColumn("tokens", text.tokens(column)), "tokens")


def flatten_tokens(df: DataFrame, *keep_cols: str, column: str = "tokens") -> DataFrame:
    """Explode an array column into ``pos`` and ``token`` rows, retaining ``keep_cols``."""
    # Spark infers a filter on the array for a non-outer explode, which would tokenize twice.
    exploded_df = df.select(*keep_cols, posexplode_outer(column).alias("pos", "token"))
    return exploded_df.filter(col("pos").isNotNull())


def _collect_validated_values(df: DataFrame, name: str) -> list[str]:
    rows = df.take(MAX_LIST_SIZE + 1)
    if len(rows) > MAX_LIST_SIZE:
        raise ValueError(f"a {name} may hold at most {MAX_LIST_SIZE} entries")
    return sorted({value for (value,) in rows})
