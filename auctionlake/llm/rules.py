"""Quality rules as a cascade: the rule that rejects most for its cost is asked first.

A rule is a condition over measures of a text, such as the share of repeated
words. Each measure is an expression over the text and its words that is only
computed where a rule asks for it, so a document that an early rule rejects
never pays for the later ones. What every rule costs and rejects is taken from
a sample; it decides the order alone, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table
from auctionlake.sources.jsonspec import evaluated_once

#: Words are runs of characters other than white space.
WORDS = r"array_remove(split(text, '[ \\t-\\r]+'), '')"
#: Words of a window that must stand twice in a text for its words to count as repeated.
WINDOW = 5
#: Hashes of all windows of words, by their first word.
WINDOWS = (f"if(size(words) < {WINDOW}, cast(array() as array<bigint>), transform(sequence(0, size(words) - {WINDOW}), "
           "i -> xxhash64(" + ", ".join(f"words[i + {k}]" for k in range(WINDOW)) + ")))")
#: First words of the windows that occur twice or more: equal windows stand side by side once sorted.
REPEATED = """transform(array(array_sort(transform({windows}, (w, i) -> struct(w, i)))), s ->
    array_sort(filter(transform(s, (x, i) -> if(x.w = get(s, i - 1).w or x.w = get(s, i + 1).w, x.i, null)),
                      i -> i is not null)))[0]"""
LINES = "filter(split(text, '\\n'), l -> l rlike '[^ \\\\t-\\\\r]')"

#: What rules ask about, as SQL over the text and its words.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "char_length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": f"transform(array({LINES}), l -> size(l) - size(array_distinct(l)))[0]",
    "n_repeat_words": f"""transform(array({WINDOWS}), w -> if(size(array_distinct(w)) = size(w), 0,
        transform(array({REPEATED.format(windows='w')}), s -> aggregate(transform(s, (p, i) ->
            least({WINDOW}, coalesce(get(s, i + 1) - p, {WINDOW}))), 0, (a, b) -> a + b))[0]))[0]""",
    "n_lines": f"size({LINES})",
    "n_letters": "char_length(regexp_replace(text, '[^\\\\p{L}]+', ''))",
    "n_capitals": "char_length(regexp_replace(text, '[^\\\\p{Lu}]+', ''))",
    "n_shouts": "regexp_count(text, '!!|[?][?]')",
}

#: When a text is rejected. The first two always hold for the corpus; the others tell text from debris.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "10 * n_letters < 3 * word_chars",
    "capitals": "10 * n_capitals > 4 * n_letters",
    "shouting": "10 * n_shouts > n_words",
}
BASE_RULES = ("few_words", "repeated_words")
#: Documents that rules are timed on, and the longest of them. They decide the order of the rules, never a verdict.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 1_000, 20_000


def _measured(condition: str, known: Sequence[str]) -> str:
    """The condition with every measure that is not a column yet written out."""
    return re.sub(r"\b[a-z_]+\b", lambda m: f"({MEASURES[m[0]]})" if m[0] in MEASURES and m[0] not in known else m[0],
                  condition)


def cheapest_first(sample: DataFrame, rules: dict[str, str], known: Sequence[str] = ()) -> list[str]:
    """The rules in the order in which they reject most per second, each judged on what the earlier ones leave.

    sample has text, words and the known measures.
    """
    conditions = {name: _measured(rule, known) for name, rule in rules.items()}

    def seconds(condition: str) -> float:
        job = sample.agg(F.count(F.expr(f"if({condition}, 1, null)")))
        job.collect()
        start = time.perf_counter()
        job.collect()
        return time.perf_counter() - start

    idle = seconds("false")
    costs = {name: max(seconds(condition) - idle, 0.001) for name, condition in conditions.items()}
    failed = Counter({frozenset(name for name in rules if row[name]): row["count"] for row in sample.select(
        *[F.coalesce(F.expr(c), F.lit(False)).alias(name) for name, c in conditions.items()]).groupBy(*rules).count().collect()})
    order: list[str] = []
    while len(order) < len(rules):
        gain = {name: sum(n for names, n in failed.items() if name in names) / costs[name]
                for name in rules if name not in order}
        order.append(max(gain, key=lambda name: (gain[name], -costs[name])))
        failed = Counter({names: n for names, n in failed.items() if order[-1] not in names})
    return order


def judged(docs: DataFrame, rules: dict[str, str] | None = None, measures: Sequence[str] = (),
           order: Sequence[str] | None = None, text_col: str = "text") -> DataFrame:
    """(row, measures..., failed_rule) of every document: row holds all its columns.

    failed_rule is the first rule of the cascade that rejects the text, null
    if none does. Whether a text is rejected does not depend on the order,
    which is found from a sample unless it is given. The measures asked for
    are computed for every document, as the caller wants to see them.

    A null text counts as empty. Texts are judged whole. Rows are kept as they
    are, also those that repeat an id or have none, whatever their columns are
    called; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("words", F.expr(WORDS))
        return rows.select("*", *[F.expr(MEASURES[m]).cast("bigint").alias(m) for m in measures])

    if order is None:
        some = texts.select("text").filter(F.char_length("text") <= SAMPLE_CHARACTERS).take(SAMPLE_ROWS)
        sample = docs.sparkSession.createDataFrame(some, "text string")
        order = cheapest_first(staged(prepared(sample), "rule-sample"), rules, measures)
    cascade = "case " + " ".join(f"when {_measured(rules[name], measures)} then '{name}'" for name in order) + " end"
    # A filter pushed below this point would cut the text into words again for every word.
    return evaluated_once(prepared(texts).select("row", *measures, F.expr(cascade).alias("failed_rule")))


def kept_documents(docs: DataFrame, rules: dict[str, str] | None = None, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return judged(docs, rules, text_col=text_col).filter("failed_rule is null").select("row.*")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure and decide for every document of the data folder."""
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = " or ".join(f"({RULES[name]})" for name in BASE_RULES)
    return judged(table(spark, data_dir, "documents").select("doc_id", "text"), measures=shown).select(
        "row.doc_id", *shown, F.expr(base).alias("base_failed"), F.col("failed_rule").isNull().alias("kept"))
