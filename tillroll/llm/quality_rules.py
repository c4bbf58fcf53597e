"""Quality scores by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents.  Each path from a root to a
node is a rule, a conjunction of comparisons.  A logistic regression with an
absolute-value penalty then weighs all rules and leaves most with no weight.
The rest is compiled into one Spark column expression, so scoring a corpus
needs nothing but built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bounded_sample, let
from tillroll.llm.text_statistics import text_statistics

#: Labelled documents that the rules are learned from, at most about.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002

FEATURES = (
    "n_words",
    "word_length",
    "symbols",
    "repeated",
    "distinct",
    "equal_lines",
    "capitals",
    "exclamations",
)

Rule = tuple[tuple[int, str, float], ...]


def quality_features(text: Column) -> Column:
    """A struct of the statistics that rules compare, all double; zeros for a null or empty text."""
    text = F.coalesce(text, F.lit(""))

    def shares(s: Column) -> Column:
        n = F.greatest(s["n_words"], F.lit(1)).cast("double")
        values = (
            s["n_words"],
            s["word_chars"] / n,
            s["n_symbols"] / n,
            s["n_repeat_words"] / n,
            s["n_distinct_words"] / n,
            s["n_dup_lines"],
            (F.size(F.split(text, "[A-Z]{2,}")) - 1) / n,
            (F.size(F.split(text, "!")) - 1) / n,
        )
        return F.struct(*[v.cast("double").alias(name) for name, v in zip(FEATURES, values, strict=True)])

    return let(text_statistics(text), shares)


_LINE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-0-9.Ee]+)\)$")


def tree_rules(description: str) -> set[Rule]:
    """All paths of the trees in a forest's printed form, as sorted conjunctions."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in description.splitlines():
        if m := _LINE.match(line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(m[2]), m[3], float(m[4])))]
            rules.add(tuple(sorted({p[1] for p in path})))
        elif line.strip().startswith("Tree"):
            path = []
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with weights, and the weight of a document that none applies to."""

    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, features: str) -> Column:
        """Probability of the label 1 from the struct column ``features``."""
        total = reduce(
            lambda a, b: a + b,
            [F.when(rule_column(r, features), w).otherwise(0.0) for r, w in zip(self.rules, self.weights, strict=True)],
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-total))


def rule_column(rule: Rule, features: str) -> Column:
    tests = [
        F.col(f"{features}.{FEATURES[i]}") <= limit if sign == "<=" else F.col(f"{features}.{FEATURES[i]}") > limit
        for i, sign, limit in rule
    ]
    return reduce(lambda a, b: a & b, tests)


def learn_rules(labelled: DataFrame, features: str = "features", label: str = "label", key: str = "doc_id") -> RuleEnsemble:
    """An ensemble learned from about ``TRAINING_ROWS`` rows; other labels than 0 and 1 don't count.

    With labels of one kind, or none, every text gets the same score.
    """
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)), key, TRAINING_ROWS)
    rows = rows.select(F.col(label).cast("double").alias("label"), f"{features}.*").cache()
    try:
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:
            return RuleEnsemble((), (), 20.0 if 1.0 in counts else -20.0 if counts else 0.0)
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, subsamplingRate=0.5).fit(vectors)
        rules = sorted(tree_rules(forest.toDebugString))
        if not rules:
            return RuleEnsemble((), (), 0.0)
        applied = F.array(*[rule_column(r, "f").cast("double") for r in rules])
        tested = rows.select("label", F.struct(*FEATURES).alias("f")).select("label", array_to_vector(applied).alias("features"))
        model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(tested)
        weighed = [(r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w]
        return RuleEnsemble(tuple(r for r, _ in weighed), tuple(w for _, w in weighed), float(model.intercept))
    finally:
        rows.unpersist()
