"""Quality rules whose cutoffs follow the data.

Every document is measured once.  KLL quantile sketches of each measure are
built per language and source; sketches of one language merge into the
language's own, which stand in where a source has few documents.  The cutoff of
a group is its upper quartile plus a slack, so a source with naturally longer
words or more tables is judged against its own kind, and a clean group loses
nothing.  The measures then join their group's cutoffs and the rules are applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.sources.tables import materialize

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Slack above the group's upper quartile for each measure, and the fixed base rules."""

    symbols_per_word: float = 0.15
    repeated_line_share: float = 0.35
    repeated_word_share: float = 0.3
    chars_per_word: float = 2.5
    min_words: int = 50
    max_repeated_percent: int = 50
    #: Fewer documents than this leave a source's quartile to chance; its language's cutoff is used.
    min_group: int = 50


MEASURES = ("symbols_per_word", "repeated_line_share", "repeated_word_share", "chars_per_word")


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows, lines with a word)."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return 0, 0, 0, 0, 0, 0
    joined = b"".join(words)
    chars = len(joined) - int(np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) == 0x80))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.split()]
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def measure(docs: DataFrame) -> DataFrame:
    """The measures of every whole text; one row per row of ``docs``."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure_text(t.as_py()) for t in batch.column(3)], np.int64).reshape(-1, len(counts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(rows[:, k]) for k in range(len(counts)))],
                names=["doc_id", "lang", "source", *counts])

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in counts)
    source = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return source.mapInArrow(run, schema).withColumns({
        "symbols_per_word": F.col("n_symbols") / words, "repeated_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words, "chars_per_word": F.col("word_chars") / words})


def cutoffs(measured: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per language and source, the highest value of each measure that still passes."""
    by_source = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES])
    own = lambda m: F.when(F.col("n") >= rules.min_group, F.col(m)).otherwise(F.col(f"lang_{m}"))
    return (by_source.withColumnRenamed("lang", "l")
            .join(by_lang, F.col("l").eqNullSafe(F.col("lang")))
            .select("lang", "source", *[
                (F.kll_sketch_get_quantile_double(own(m), F.lit(0.75)) + getattr(rules, m)).alias(f"max_{m}")
                for m in MEASURES]))


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    ``base_failed`` marks texts with too few words or mostly repeated ones;
    ``kept`` needs that to be false and every measure within its group's cutoff.
    Null and empty texts have no words and fail the base rule; a null language
    or source is a group of its own; repeated rows are judged each; an empty
    table gives an empty result.
    """
    measured = materialize(measure(docs), "quality-measures")
    limits = cutoffs(measured, rules).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
    base_failed = ((F.col("n_words") < rules.min_words)
                   | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")))
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"max_{m}"))
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.coalesce(within, F.lit(True))).alias("kept"))
