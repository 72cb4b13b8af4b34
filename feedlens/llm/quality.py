"""Quality filtering by weak supervision.

Several simple rules look at each document and vote "good", "bad" or abstain.
No single rule decides: expectation-maximisation over the vote patterns of the
whole corpus estimates how reliable each rule is, and a document stays if its
posterior probability of being good is high enough. Documents that fail the
plain base checks (hardly any words, or mostly repeated phrases) never stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm import texts
from feedlens.llm.storage import keep

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_upper", "n_letters", "n_echoes", "n_shouts", "n_marks", "n_runs"]
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_IS_MARK = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])
_IS_LETTER = _IS_UPPER | np.isin(np.arange(256), np.arange(97, 123))


def _measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    n = len(bounds) - 1
    words, lines = texts.words_of(data, bounds), texts.lines_of(data, bounds)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    starts_char = (data & 0xC0) != 0x80
    space = texts.IS_SPACE[data]

    # lines with a word that equal an earlier line of the same text
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~space, out=filled[1:])
    spoken = np.flatnonzero(filled[lines.end] > filled[lines.start])
    line_owner = lines.owner()[spoken]
    _, repeated_line = _seen(lines.hash[spoken], line_owner)

    # words inside five-word windows that occur twice or more in the same text
    hashes, at, owner = texts.windows_of(words)
    often, _ = _seen(hashes, owner)
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, at[often], 1)
    np.add.at(cover, at[often] + texts.SHINGLE_WORDS, -1)
    owners = words.owner()
    echoes = np.zeros(len(owners), bool)
    echoes[1:] = (words.hash[1:] == words.hash[:-1]) & (owners[1:] == owners[:-1])
    run = np.zeros(len(data), bool)  # a third equal punctuation mark in a row
    run[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & _IS_MARK[data[2:]]
    return {
        "n_words": words.counts(),
        "word_chars": texts.per_text(starts_char & ~space, bounds),
        "n_symbols": texts.per_text(_IS_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_owner[repeated_line], minlength=n),
        "n_repeat_words": texts.per_text(np.cumsum(cover)[:-1] > 0, words.first),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_upper": texts.per_text(_IS_UPPER[data], bounds),
        "n_letters": texts.per_text(_IS_LETTER[data], bounds),
        "n_echoes": texts.per_text(echoes, words.first),
        "n_shouts": texts.per_text(data == 33, bounds),
        "n_marks": texts.per_text(_IS_MARK[data], bounds),
        "n_runs": texts.per_text(run, bounds),
    }


def _seen(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurs twice or more in its text, equals an earlier piece of its text)."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    either = same.copy()
    either[:-1] |= same[1:]
    often, earlier = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    often[order], earlier[order] = either, same
    return often, earlier


@F.arrow_udf(T.StructType([T.StructField(s, T.LongType()) for s in SIGNALS]))
def text_signals(text: pa.Array) -> pa.Array:
    """Counts that the rules look at, for each text (null: empty)."""
    found = [_measure(data, bounds) for _, data, bounds in texts.text_blocks(text)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([f[s] for f in found]) if found else [], pa.int64()) for s in SIGNALS], SIGNALS)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(s: Column) -> dict[str, Column]:
    """Votes of each rule from the signals: 1 good, -1 bad, 0 abstain."""
    share = lambda part, whole: s[part] / F.nullif(s[whole], F.lit(0))
    symbols, upper = share("n_symbols", "n_words"), share("n_upper", "n_letters")
    repeats, echoes = share("n_repeat_words", "n_words"), share("n_echoes", "n_words")
    copies, shouts = share("n_dup_lines", "n_lines"), share("n_shouts", "n_words")
    length = share("word_chars", "n_words")
    marks, runs = share("n_marks", "word_chars"), share("n_runs", "n_words")
    return {
        "symbols": _vote(symbols, symbols < 0.02, symbols > 0.2),
        "capitals": _vote(upper, upper < 0.2, upper > 0.5),
        "phrases": _vote(repeats, repeats < 0.05, repeats > 0.2),
        "echoes": _vote(echoes, echoes < 0.05, echoes > 0.15),
        "lines": _vote(copies, copies < 0.05, copies > 0.6),
        "shouting": _vote(shouts, shouts < 0.05, shouts > 0.3),
        "marks": _vote(marks, marks < 0.08, marks > 0.16),
        "runs": _vote(runs, runs < 0.02, runs > 0.1),
        "word_size": _vote(length, length.between(2.5, 11), (length < 2) | (length > 15)),
    }


@dataclass(frozen=True)
class RuleModel:
    """``good``: share of good documents; ``weights[rule][vote + 1]``: log odds that a vote adds."""

    good: float
    weights: dict[str, list[float]]

    def probability(self, votes: dict[str, Column]) -> Column:
        odds = F.lit(float(np.log(self.good / (1 - self.good))))
        for rule, vote in votes.items():
            odds += F.element_at(F.array(*map(F.lit, self.weights[rule])), vote + 2)
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rounds: int = 100) -> RuleModel:
    """Estimate every rule's reliability from the votes alone.

    Only the counts of distinct vote patterns reach the driver: at most three
    to the power of the number of rules, whatever the corpus holds. A prior
    worth a twentieth of the documents says that a rule seldom objects to a good
    document but overlooks most kinds of bad ones. That fixes which of the two classes is
    "good", and lets one clear objection count for more than other rules' silence. An empty corpus keeps it.
    """
    rules = votes.columns
    rows = votes.groupBy(*rules).count().collect()
    seen = np.array([[r[k] + 1 for k in rules] for r in rows], int).reshape(-1, len(rules))
    count = np.array([r["count"] for r in rows], float)
    belief = np.array([[0.2, 0.1, 0.7], [0.003, 0.1, 0.897]])  # by class (bad, good) and vote (bad, none, good)
    prior = belief * max(count.sum() * 0.05, 1)
    table = np.repeat(belief[:, None, :], len(rules), 1)
    good = 0.8
    for _ in range(rounds):
        like = np.log([1 - good, good])[:, None] + np.log(table)[:, np.arange(len(rules)), seen].sum(-1)
        share = np.exp(like - like.max(0, initial=-np.inf)) if len(count) else np.zeros((2, 0))
        share = share / share.sum(0) * count
        good = (share[1].sum() + 8) / (count.sum() + 10)
        table = np.stack([[np.bincount(seen[:, j], share[c], 3) + prior[c] for j in range(len(rules))] for c in (0, 1)])
        table /= table.sum(-1, keepdims=True)
    weights = np.log(table[1] / table[0])
    return RuleModel(float(good), {rule: [float(x) for x in weights[j]] for j, rule in enumerate(rules)})


def base_failed(s: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word phrases."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def quality_scores(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """One row per document: its signals, votes, probability of being good, and whether to keep it.

    Null and empty texts have no words and fail the base checks. Equal texts
    get equal verdicts. Other columns of ``docs`` are not needed and not returned.
    """
    s = F.col("signals")
    measured = keep(docs.select("doc_id", text_signals("text").alias("signals")), "quality-signals")
    model = fit_rules(measured.select(*[v.alias(k) for k, v in rule_votes(s).items()]))
    return measured.select(
        "doc_id", *[s[k].alias(k) for k in SIGNALS[:5]], base_failed(s).alias("base_failed"),
        model.probability(rule_votes(s)).alias("p_good"), F.struct(*[v.alias(k) for k, v in rule_votes(s).items()]).alias("votes"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))


def keep_good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules accept, with all their columns unchanged.

    Signals are computed again for the filter, which costs less than shuffling
    every text to join the verdicts.
    """
    s = F.col("_signals")
    votes = docs.select(text_signals("text").alias("_signals")).select(*[v.alias(k) for k, v in rule_votes(s).items()])
    model = fit_rules(votes)
    return (docs.withColumn("_signals", text_signals("text"))
            .where(~base_failed(s) & (model.probability(rule_votes(s)) >= least)).drop("_signals"))
