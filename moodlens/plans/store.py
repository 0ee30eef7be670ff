"""Where trained models live, and training them on demand.

Scoring jobs need "a model saved by a training job". A model is stored under
the shared working folder at a path derived from what it was trained on (the
corpus table's path, size and modification time), the family, corpus, feature
variant and seed. A scoring job loads the model at that path when it exists
and runs the training job to create it otherwise, so the first job pays for
training and the rest reuse its result.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from moodlens.plans.pipeline import FeatureSpec
from moodlens.plans.training import DEFAULT_CORPUS, TrainingResult, train_model
from moodlens.session import new_run_dir, work_root
from moodlens.sources.models import latest_version, load_notes
from moodlens.sources.tables import LABELLED_POSTS, labelled_posts, table_path

_loaded: dict[str, tuple[PipelineModel, dict]] = {}
_lock = threading.Lock()


def _file_signature(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    return f"{fs.makeQualified(p).toString()}|{st.getLen()}|{st.getModificationTime()}"


def model_dir(spark: SparkSession, folder: str, family: str,
              corpus: str | None = DEFAULT_CORPUS, spec: FeatureSpec = FeatureSpec(),
              seed: int = 42) -> str:
    sig = _file_signature(spark, table_path(folder, LABELLED_POSTS))
    words = "|".join(spec.stop_words) if spec.stop_words is not None else ""
    raw = f"{sig}|{family}|{corpus}|{spec.variant}|{spec.ngram}|{words}|{seed}"
    digest = hashlib.sha1(raw.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/moodlens/models/{family}-{corpus or 'all'}-{spec.variant}-{digest}"


def train_and_store(spark: SparkSession, folder: str, family: str,
                    corpus: str | None = DEFAULT_CORPUS,
                    spec: FeatureSpec = FeatureSpec(), seed: int = 42) -> TrainingResult:
    """Run the training job and keep its model and figures at the model path."""
    base = model_dir(spark, folder, family, corpus, spec, seed)
    result = train_model(
        labelled_posts(spark, folder), family, corpus, seed,
        model_path=base,
        held_out_path=new_run_dir(spark, f"held-out-{family}"),
        spec=spec,
    )
    with _lock:
        _loaded[base] = (result.model, result.summary())
    return result


def trained_model(spark: SparkSession, folder: str, family: str,
                  corpus: str | None = DEFAULT_CORPUS,
                  spec: FeatureSpec = FeatureSpec(), seed: int = 42) -> tuple[PipelineModel, dict]:
    """The stored model and its figures, training it first when there is none."""
    base = model_dir(spark, folder, family, corpus, spec, seed)
    with _lock:
        if base in _loaded:
            return _loaded[base]
    version = latest_version(spark, base)
    if version is not None:
        pair = (PipelineModel.load(version), load_notes(spark, version))
        with _lock:
            _loaded[base] = pair
        return pair
    result = train_and_store(spark, folder, family, corpus, spec, seed)
    return result.model, result.summary()


def trained_models(spark: SparkSession, folder: str, wanted: list[tuple[str, str | None]],
                   spec: FeatureSpec = FeatureSpec(), seed: int = 42) -> list[tuple[PipelineModel, dict]]:
    """``trained_model`` for several (family, corpus) pairs, trained side by side.

    Each training job is a chain of short distributed fits that leaves cores
    idle between jobs; running the missing ones at once fills them.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(wanted))) as pool:
        futures = [pool.submit(trained_model, spark, folder, fam, corpus, spec, seed)
                   for fam, corpus in wanted]
        return [f.result() for f in futures]
