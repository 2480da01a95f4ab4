"""Quality rules as a ledger: each rule is evaluated once, its outcome kept as a bit.

``rule_ledger`` measures every text and sets one bit for each rule that it
fails. Policies are named lists of rules, kept by version, so deciding anew is
one bitwise AND over a narrow table, and what each rule costs follows from
counting bit patterns. Texts are read once, whatever the number of policies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rules in the order of their bits; new ones go to the end. Each is true where a text fails.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "shouting": "5 * n_capitals > 2 * word_chars",
    "few_distinct_words": "n_words >= 50 and 100 * n_distinct_words < 8 * n_words",
    "exclamations": "5 * n_exclamations > n_words",
}


@dataclass(frozen=True)
class Policy:
    """The rules that a text has to pass under one version of a policy."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_short", "repeated_passages"))
POLICIES = {p.version: p for p in (BASE, Policy("1", tuple(RULES)[:5]), Policy("2", tuple(RULES)))}


def _count_without(text: Column, dropped: str) -> Column:
    """How many characters of ``text`` are in ``dropped``."""
    return (F.length(text) - F.length(F.translate(text, dropped, ""))).cast("long")


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measurements that the rules refer to; null texts count as empty.

    ``n_repeat_words`` counts the words covered by runs of 8 words that occur
    twice or more in the text, the first one included. Columns that already
    have one of the new names are replaced. The text column is dropped.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    taken = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
             "n_capitals", "n_distinct_words", "n_exclamations", "words_", "lines_", "runs_", text_column}
    others = [c for c in docs.columns if c not in taken]
    rows = docs.select(
        *others,
        F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "").alias("words_"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "")) != "").alias("lines_"),
        (F.length(text) - _count_without(text, " \t\n\x0b\f\r")).alias("word_chars"),
        _count_without(text, SYMBOLS).alias("n_symbols"),
        _count_without(text, "!").alias("n_exclamations"),
        _count_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
    starts = F.sequence(F.lit(1), F.size("words_") - WINDOW + 1)
    runs = F.when(F.size("words_") > WINDOW,
                  F.transform(starts, lambda i: F.xxhash64(F.slice("words_", i, WINDOW))))
    rows = rows.select(
        *others, "word_chars", "n_symbols", "n_exclamations", "n_capitals",
        F.size("words_").cast("long").alias("n_words"),
        F.size(F.array_distinct("words_")).cast("long").alias("n_distinct_words"),
        F.size("lines_").cast("long").alias("n_lines"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
        runs.alias("runs_"))
    return rows.withColumn(
        "n_repeat_words",
        F.when(F.size(F.array_distinct("runs_")) < F.size("runs_"), _covered("runs_")).otherwise(0).cast("long")
    ).drop("runs_")


def _covered(runs: str) -> Column:
    """Words covered by runs whose hash occurs more than once.

    Sorting pairs of hash and position puts equal runs side by side; a walk over
    the repeated positions in order then adds what each covers beyond the last.
    """
    pairs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"))
    size = F.size(runs)

    def neighbours(sorted_pairs: Column) -> Column:
        before = F.concat(F.array(none), F.slice(sorted_pairs, 1, size - 1))
        after = F.concat(F.slice(sorted_pairs, 2, size), F.array(none))
        marked = F.zip_with(F.zip_with(sorted_pairs, before, lambda x, y: F.struct(
            x["h"].alias("h"), x["i"].alias("i"), x["h"].eqNullSafe(y["h"]).alias("twin"))), after,
            lambda x, y: F.when(x["twin"] | x["h"].eqNullSafe(y["h"]), x["i"]))
        return F.array_sort(F.array_compact(marked))

    start = F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(neighbours(pairs), start, lambda state, i: F.struct(
        (state["sum"] + F.least(F.lit(WINDOW), i - state["last"])).alias("sum"), i.alias("last")),
        lambda state: state["sum"])


def rule_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The measurements and ``failed_rules``, with bit n set where a text fails rule n of ``RULES``."""
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(0) for n, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure_texts(docs, text_column).withColumn("failed_rules", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def rule_costs(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: ``rule``, texts it ``fails``, and texts ``only`` it rejects.

    The last is what dropping the rule would win back. Counts come from the
    few distinct bit patterns, not from the texts.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in policy.rules]))
    return (patterns.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))
