"""The sentiment model as an MLlib pipeline.

Stages, in order:

1. ``clean``: a ``SQLTransformer`` that writes the cleaned text (trim, strip
   ASCII punctuation, squeeze repeats; null scored as '') to ``cleaned``;
2. ``Tokenizer``: lower-case and split at each whitespace character;
3. optional term stages: English stop words removed, or word bigrams appended;
4. ``HashingTF``: token counts per hash bucket;
5. ``IDF``: inverse-document-frequency weights fitted on the training rows;
6. the classifier: logistic regression, random forest or linear SVM.

Because cleaning is a stage, a saved model carries it: the same model object
scores tables, streams and held-out rows with identical preparation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    HashingTF, IDF, NGram, SQLTransformer, StopWordsRemover, Tokenizer,
)

from moodlens.functions.text import PUNCT_PATTERN, REPEAT_PATTERN

LR = "lr"
RF = "rf"
SVC = "svc"
FAMILIES = (LR, RF, SVC)


def _sql_string(s: str) -> str:
    """A Spark SQL string literal for ``s`` (unicode escapes, backslashes doubled)."""
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x21 or ord(ch) > 0x7E:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def clean_sql(input_col: str = "text", output_col: str = "cleaned") -> str:
    """SQL for the cleaning stage; the same rule as ``functions.text.clean_text``."""
    edges = _sql_string("".join(chr(c) for c in range(0x21)))
    trimmed = f"btrim(coalesce(`{input_col}`, ''), {edges})"
    stripped = f"regexp_replace({trimmed}, {_sql_string(PUNCT_PATTERN)}, '')"
    squeezed = f"regexp_replace({stripped}, {_sql_string(REPEAT_PATTERN)}, '$1$1')"
    return f"SELECT *, {squeezed} AS `{output_col}` FROM __THIS__"


@dataclass(frozen=True)
class FeatureSpec:
    """Which terms are hashed: tokens, tokens minus stop words, or tokens + bigrams."""

    stop_words: tuple[str, ...] | None = None
    ngram: int | None = None

    @property
    def variant(self) -> str:
        if self.stop_words is not None:
            return "stopwords"
        if self.ngram:
            return f"ngram{self.ngram}"
        return "tokens"


@dataclass
class Stages:
    """The unfitted hashing, IDF and classifier stages, kept to address grid parameters."""

    hashing: HashingTF
    idf: IDF
    classifier: object


def prep_stages(spec: FeatureSpec = FeatureSpec()) -> tuple[list[Transformer], str]:
    """Stateless stages from raw ``text`` to the hashed term column; its name."""
    stages: list[Transformer] = [
        SQLTransformer(statement=clean_sql("text", "cleaned")),
        Tokenizer(inputCol="cleaned", outputCol="words"),
    ]
    terms = "words"
    if spec.stop_words is not None:
        stages.append(StopWordsRemover(inputCol="words", outputCol="filtered",
                                       stopWords=list(spec.stop_words), caseSensitive=True))
        terms = "filtered"
    elif spec.ngram:
        stages.append(NGram(n=spec.ngram, inputCol="words", outputCol="grams"))
        stages.append(SQLTransformer(
            statement="SELECT *, concat(words, grams) AS terms FROM __THIS__"))
        terms = "terms"
    return stages, terms


def make_classifier(family: str, seed: int = 42):
    """The classifier of a family with the trainers' fixed settings."""
    if family == LR:
        return LogisticRegression(maxIter=100, featuresCol="features", labelCol="label")
    if family == RF:
        return RandomForestClassifier(
            numTrees=100, maxDepth=5, maxBins=32, impurity="gini", bootstrap=True,
            featureSubsetStrategy="auto", seed=seed, featuresCol="features", labelCol="label",
        )
    if family == SVC:
        return LinearSVC(maxIter=100, regParam=0.0, fitIntercept=True,
                         featuresCol="features", labelCol="label")
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


def feature_model_stages(terms_col: str, family: str, seed: int = 42) -> Stages:
    """Hashing, IDF and classifier: the stages fitted per candidate and fold."""
    hashing = HashingTF(inputCol=terms_col, outputCol="rawFeatures", numFeatures=1000)
    idf = IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0)
    return Stages(hashing=hashing, idf=idf, classifier=make_classifier(family, seed))


def fitted_pipeline(prep: list[Transformer], fitted_tail: PipelineModel) -> PipelineModel:
    """The deployable model: stateless preparation followed by the tuned stages."""
    return PipelineModel(stages=list(prep) + list(fitted_tail.stages))


def tail_pipeline(stages: Stages) -> Pipeline:
    return Pipeline(stages=[stages.hashing, stages.idf, stages.classifier])


# Output columns a fitted pipeline adds, dropped before writing predictions.
INTERMEDIATE_COLS = (
    "cleaned", "words", "filtered", "grams", "terms", "rawFeatures", "features",
    "rawPrediction", "probability",
)
