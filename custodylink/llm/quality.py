"""Document quality by weak supervision.

Each rule votes good (1), bad (-1) or abstains (0) on a document. How reliable
each rule is follows from how the rules agree over the whole corpus: expectation
maximisation of a two-class model in which rules err independently. A document
is kept by its posterior probability of being good, so one failing rule does
not throw it away.

The text is read once. Fitting works on the counts of the vote patterns, at most
3 ** rules rows, which the driver collects once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.llm.words import WORD
from custodylink.session import materialize

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of eight that occur at least twice in the text, first occurrence included."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            again = F.filter(pairs, lambda p, k: (
                (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"])
            ))
            return F.array_sort(F.transform(again, lambda p: p["i"]))

        def total(at: Column) -> Column:
            # Each run adds the words up to the next run's start, eight at most.
            steps = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, _let(_let(ordered, starts), total)).otherwise(0)

    def windows(coded: Column) -> Column:
        count = F.size(coded) - (WINDOW - 1)
        at = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(F.slice(coded, i, WINDOW)))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts for every document.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one), ``n_repeat_words``, ``n_letter_words`` and ``n_ended_lines``.
    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    length = F.length(text)
    counted = F.struct(
        (length - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.length(F.translate(text, SPACES, "")).alias("word_chars"),
        _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).alias("n_letter_words"),
        )).alias("w"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            F.size(F.filter(x, lambda line: line.rlike(r"""[.!?:;"'”»)]\s*$"""))).alias("n_ended_lines"),
        )).alias("x"),
    )
    names = ["n_symbols", "word_chars", "w.n_words", "w.n_repeat_words", "w.n_letter_words", "x.n_lines",
             "x.n_dup_lines", "x.n_ended_lines"]
    return docs.select(F.col(id_col).alias("doc_id"), counted.alias("c")).select(
        "doc_id", *[F.col(f"c.{name}").cast("long").alias(name.split(".")[-1]) for name in names]
    )


def _vote(value: Column, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """Good inside the first range, abstain inside the second, bad outside both."""
    return F.when(value.between(*good), 1).when(value.between(*fair), 0).otherwise(-1)


def votes() -> dict[str, Column]:
    """The rules, each over the columns of ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "symbols": _vote(F.col("n_symbols") / words, (0, 0.1), (0, 0.25)),
        "word_length": _vote(F.col("word_chars") / words, (3.5, 6.5), (3, 9)),
        "letters": _vote(F.col("n_letter_words") / words, (0.9, 1), (0.75, 1)),
        "line_ends": _vote(F.col("n_ended_lines") / lines, (0.8, 1), (0.3, 1)),
        "line_copies": _vote(F.col("n_dup_lines") / lines, (0, 0.1), (0, 0.3)),
        "repeats": _vote(F.col("n_repeat_words") / words, (0, 0.05), (0, 0.2)),
    }


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


class VoteModel:
    """Share of good documents and, per rule, how each class votes."""

    def __init__(self, names: list[str], good: float = 0.8, accuracy: float = 0.8):
        self.names = names
        self.good = good
        wrong = (1 - accuracy) / 2
        # rates[class][rule] = probability of the votes (-1, 0, 1).
        self.rates = {
            "good": {name: (wrong, wrong, accuracy) for name in names},
            "bad": {name: (accuracy, wrong, wrong) for name in names},
        }

    def posterior(self) -> Column:
        """Probability that a document with these ``votes`` is good. An abstention says nothing."""
        weights = [
            [math.log(g / b) if vote else 0.0 for vote, g, b in zip((-1, 0, 1), self.rates["good"][n], self.rates["bad"][n])]
            for n in self.names
        ]
        # As one array constant, so that every fitting step runs the same compiled code.
        flat = F.array(*[F.lit(w) for rule in weights for w in rule])
        each = F.transform("votes", lambda vote, i: F.get(flat, i * 3 + vote + 1))
        prior = F.get(F.array(F.lit(math.log(self.good / (1 - self.good)))), F.lit(0))
        return 1 / (1 + F.exp(-F.aggregate(each, prior, lambda a, w: a + w)))

    def fit(self, patterns: DataFrame, tolerance: float = 1e-6) -> VoteModel:
        """Expectation maximisation over vote patterns and their counts ``n``. No rows: the starting model.

        Ends when neither the share nor any rate of either class changes by more
        than ``tolerance``: the share can stand still while the rates still move.
        Votes without any pattern could keep the rates swinging for ever, so they
        follow more and more slowly.
        """
        rows = patterns.select("votes", "n").collect()  # at most three votes to the power of the rules
        if not rows:
            return self
        n = np.array([row["n"] for row in rows], float)
        cast = np.array([row["votes"] for row in rows])[:, :, None] == np.array([-1, 0, 1])
        rates, share = np.array([[self.rates[c][name] for name in self.names] for c in ("good", "bad")]), self.good
        step, change = 0, np.inf
        while change > tolerance:
            weights = np.log(rates[0] / rates[1]) * [1, 0, 1]
            good = 1 / (1 + np.exp(-(math.log(share / (1 - share)) + (cast * weights).sum((1, 2)))))
            held = n * np.array([good, 1 - good])
            # One pseudo-document per vote keeps every rate above zero.
            new_share = (held[0].sum() + 1) / (n.sum() + 2)
            new_rates = (np.einsum("cp,prv->crv", held, cast) + 1) / (held.sum(1)[:, None, None] + 3)
            pace = 0.5 ** (step // 1000)
            change = pace * max(abs(new_share - share), np.abs(new_rates - rates).max())
            share, rates, step = share + pace * (new_share - share), rates + pace * (new_rates - rates), step + 1
        self.good = float(share)
        self.rates = {c: dict(zip(self.names, map(tuple, own.tolist()))) for c, own in zip(("good", "bad"), rates)}
        return self


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Statistics, votes, ``base_failed``, ``posterior`` and ``kept`` for every row.

    ``kept`` is false for rows that fail a base rule and else true from a
    posterior of ``keep_from``. The model is fitted on all rows that pass the
    base rules; where there are none, its starting values hold. Null and empty
    texts fail the base rules. Repeated rows each give a row.
    """
    rules = votes()
    rows = materialize(
        text_statistics(docs, id_col, text_col).withColumns({"base_failed": base_failed(), "votes": F.array(*rules.values())})
    )
    model = VoteModel(list(rules)).fit(rows.where(~F.col("base_failed")).groupBy("votes").agg(F.count("*").alias("n")))
    return rows.withColumn("posterior", model.posterior()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("posterior") >= keep_from)
    )


def documents_quality(spark, folder: str) -> DataFrame:
    """Quality verdict on every document, with the counts it rests on."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )
