"""Quality rules for documents, evaluated as a short-circuit cascade.

A document that fails one rule needs no other. So each rule's cost, with that of the statistics that it
alone needs, and its rejection rate are measured on a sample first, and the rules are then asked in the
order of rejections per cost.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycell.llm.shared import discard, packed, saved, unpacked

SAMPLED_ROWS = 2_000
WINDOW = 5
BLOCK_WORDS = 1_000  # words whose variety is measured together; over a whole text it falls with length
WHITE = r"[\x20\x09-\x0D]"
WHITE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is true for a document to reject. They read the statistics, or `body`, the text.
BASE = {"few_words": "n_words < 10", "repeated_words": "100 * n_repeat_words > 20 * n_words"}
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "exclamations": "octet_length(body) - octet_length(replace(body, '!', '')) > 0.1 * n_words",
    "capitals": "body rlike '\\\\p{Lu}{2}' AND char_length(regexp_replace(body, '[^\\\\p{Lu}]+', '')) > 0.4 * word_chars",
    "long_words": "word_chars > 40 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * size(split(body, '\\n'))",
    "little_variety": "n_distinct < 0.2 * n_words",
}


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later steps read without computing them again.

    A plain projection may be merged into the filters and expressions that use it, and would then
    run once for each use. The optimizer doesn't look through a generator.
    """
    made = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(made)))


def _window_hash(word: Column, i: Column) -> Column:
    """Hash of the words from position ``i`` on, from the hashes of single words."""
    for j in range(1, WINDOW):
        word = word.bitwiseXOR(F.shiftleft(F.get("hashes", i + j), j))
    return word


def _occurs_again(windows: Column, i: Column, window: Column) -> Column:
    """Whether a window of a sorted list has an equal neighbour."""
    return F.coalesce(F.get(windows, i - 1)["hash"] == window["hash"], F.lit(False)) | F.coalesce(
        F.get(windows, i + 1)["hash"] == window["hash"], F.lit(False)
    )


def split_words(df: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``df`` as a struct), ``body`` (the text), its ``words`` and ``n_words``.

    Words are runs between ASCII white space; NULL, empty and blank texts have none.
    """
    row, _ = packed(df)
    texts = df.select(row, F.coalesce(df[text], F.lit("")).alias("body"))
    trimmed = F.btrim("body", F.lit(WHITE_CHARACTERS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE + "+"))
    return _computed(texts, words=words).withColumn("n_words", F.size("words").cast("bigint"))


def _word_characters(df: DataFrame) -> DataFrame:
    """Code points in words."""
    return _computed(df, word_chars=F.char_length(F.array_join("words", "")).cast("bigint"))


def _symbols(df: DataFrame) -> DataFrame:
    """Characters of SYMBOLS."""
    found = sum((F.octet_length("body") - F.octet_length(F.replace("body", F.lit(s))) for s in SYMBOLS), F.lit(0))
    return _computed(df, n_symbols=F.when(F.rlike("body", F.lit(f"[{SYMBOLS}]")), found).otherwise(0).cast("bigint"))


def _duplicate_lines(df: DataFrame) -> DataFrame:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split("body", F.lit("\n")), lambda line: F.btrim(line, F.lit(WHITE_CHARACTERS)) != "")
    repeated = F.size("lines") - F.size(F.array_distinct("lines"))
    return _computed(_computed(df, lines=lines), n_dup_lines=repeated.cast("bigint")).drop("lines")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Words inside five-word windows that occur twice or more in the text."""
    hashed = _computed(df, hashes=F.transform("words", lambda word: F.xxhash64(word)))
    windows = _computed(hashed, windows=F.transform("hashes", _window_hash)).drop("hashes").withColumn(
        "windows", F.slice("windows", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0)))
    )
    # Only texts in which a window occurs again have their windows sorted.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    ordered = _computed(windows, windows=F.when(again, F.sort_array(pairs)))
    repeats = F.filter("windows", lambda x, i: _occurs_again(F.col("windows"), i, x))
    covered = F.aggregate(
        F.sort_array(F.transform(repeats, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n"), at.alias("last")
        ),
        lambda done: done["n"],
    )
    repeated = F.when(F.col("windows").isNull(), 0).otherwise(covered)
    return _computed(ordered, n_repeat_words=repeated.cast("bigint")).drop("windows")


def _distinct_words(df: DataFrame) -> DataFrame:
    """Different words, counted anew in each block of BLOCK_WORDS words.

    A plain column: used once, it becomes part of the rule and is computed only where that is asked.
    """
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    return df.withColumn("n_distinct", F.aggregate(
        begins, F.lit(0), lambda n, at: n + F.size(F.array_distinct(F.slice("words", at + 1, F.lit(BLOCK_WORDS))))
    ))


ADDED_BY = {
    "word_chars": _word_characters,
    "n_symbols": _symbols,
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _repeated_words,
    "n_distinct": _distinct_words,
}


def with_statistics(texts: DataFrame, condition: str) -> DataFrame:
    """Add the statistics that a condition names and ``texts`` lacks; there is no shuffle."""
    for name in sorted(set(re.findall(r"\w+", condition)) & set(ADDED_BY) - set(texts.columns)):
        texts = ADDED_BY[name](texts)
    return texts


def order_rules(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules by rejected rows per second on the sample, best first.

    A rule's time includes that of the statistics that it needs and the sample lacks. Each is run
    twice, and the faster run counts: the first one also compiles.
    """
    def run(rule: str) -> tuple[int, float]:
        seconds = []
        for _ in range(2):  # planned anew, or Spark would reuse the first run's shuffle files
            begun = time.perf_counter()
            rejected = with_statistics(sample, rule).agg(F.count_if(F.expr(rule))).first()[0]
            seconds.append(time.perf_counter() - begun)
        return rejected, min(seconds)

    run("size(words) >= 0")  # so that no rule pays for the first reading
    _, fixed = run("size(words) >= 0")
    gain = {}
    for name, rule in rules.items():
        rejected, seconds = run(rule)
        gain[name] = rejected / max(seconds - fixed, 0.001)
    return sorted(gain, key=lambda name: (-gain[name], name))


def _sample(df: DataFrame) -> DataFrame:
    """About SAMPLED_ROWS random rows, on which rules are measured."""
    return df.sample(min(1.0, 1.5 * SAMPLED_ROWS / max(df.count(), 1)), seed=5).limit(SAMPLED_ROWS)


def apply_quality_rules(df: DataFrame, rules: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Add the five statistics, ``base_failed``, ``kept`` and ``rejected_by`` to each row.

    ``n_words``: runs between ASCII white space. ``word_chars``: code points in words.
    ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an
    earlier line. ``n_repeat_words``: words inside five-word windows that occur twice or more in
    the text. All are 0 for NULL, empty and blank texts.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in repeated windows. Such
    rows, and those that any of ``rules`` (name to SQL condition, default RULES) rejects, are not
    kept. ``rejected_by`` names the first rule that did; as the order of the rules follows from
    measured times, it can differ between runs, ``kept`` cannot. A condition that is NULL doesn't
    reject. Repeated rows are judged each on its own, and an empty table gives an empty result.
    Existing columns of these names are replaced.
    """
    rules = RULES if rules is None else rules
    added = {*STATISTICS, "base_failed", "kept", "rejected_by"}
    names = [c for c in df.columns if c.lower() not in added]
    wanted = " ".join(STATISTICS)
    sample, path = saved(with_statistics(split_words(_sample(df), text), wanted).drop("row"), "rule-sample")
    verdict = F.when(F.col("base_failed"), "base")
    for name in order_rules(sample, rules):
        verdict = verdict.when(F.expr(rules[name]), name)
    discard(df.sparkSession, path)
    measured = with_statistics(split_words(df, text), wanted).withColumn("base_failed", F.expr(" OR ".join(BASE.values())))
    return (
        with_statistics(measured, " ".join(rules.values())).withColumn("rejected_by", verdict)
        .select(*unpacked(names), *STATISTICS, "base_failed", F.isnull("rejected_by").alias("kept"), "rejected_by")
    )


def drop_low_quality(df: DataFrame, rules: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """The rows that ``apply_quality_rules`` keeps, with their own columns only.

    Here the base conditions take part in the cascade like other rules. Each rule's statistics are
    computed for those texts alone that all rules before it let pass.
    """
    rules = BASE | (RULES if rules is None else rules)
    sample, path = saved(split_words(_sample(df), text).drop("row"), "rule-sample")
    order = order_rules(sample, rules)
    discard(df.sparkSession, path)
    left = split_words(df, text)
    for name in order:
        left = with_statistics(left, rules[name]).filter(~F.coalesce(F.expr(rules[name]), F.lit(False)))
    return left.select(*unpacked(df.columns))
