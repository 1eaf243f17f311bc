"""Model bundles: fitted models plus the scalers, feature order and settings needed for scoring.

A bundle is saved as a directory containing the tree and network arrays as Parquet, and a JSON manifest with the
bundle's structure and remaining state. The manifest is written last, so its presence marks a complete bundle.
DataFrame-backed forests are written by Spark and, once loaded, are read lazily from the bundle directory.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, is_dataclass
from itertools import starmap
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.ml.forecasters import Average, Forecaster, Isotonic, Trees, score
from matchcast.ml.scaling import Scaler
from matchcast.ml.stored_trees import StoredNodes
from matchcast.ml.trees import NODE_DTYPE
from matchcast.operators.splits import GENDER_SEGMENTS, SEGMENTS
from matchcast.runtime import create_small_df, union_all
from matchcast.sources import files, sinks

MANIFEST_FILE = "manifest.json"
ARRAYS_DIR = "arrays"
FORESTS_DIR = "forests"

# Each array is serialized in NumPy's .npy format.
_ARRAY_SCHEMA = "number int, content binary"
_FOREST_SCHEMA = "tree long, nodes binary"


@dataclass
class ModelSet:
    """Named forecasters that were trained on the same features."""

    scaler: Scaler
    models: dict[str, Forecaster]

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add each model's predicted probability as ``<prefix><name>``. Expects unscaled feature columns."""
        models = {prefix + name: model for name, model in self.models.items()}
        return score(self.scaler.transform(df), models).drop("features")


@dataclass
class Bundle:
    """A model set for each trainable segment, plus JSON-serializable settings."""

    segments: dict[str, ModelSet]
    settings: dict[str, Any] = field(default_factory=dict)

    def score(
        self,
        df: DataFrame,
        postprocess: Callable[[DataFrame, str, list[str]], DataFrame],
    ) -> DataFrame:
        """Score each row with the models for the ``all`` segment and for its gender segment.

        ``postprocess`` is called once per gender with the scored rows, the segment name and the names of
        the added ``<segment>_<model>`` columns. The results are unioned.
        """

        def score_gender(gender: str) -> DataFrame:
            scored_df = df.filter(SEGMENTS[gender])
            for segment in ("all", gender):
                if segment in self.segments:
                    scored_df = self.segments[segment].score(scored_df, f"{segment}_")
            return postprocess(scored_df, gender, scored_df.columns[len(df.columns) :])

        return union_all(map(score_gender, GENDER_SEGMENTS))

    def score_by_segment(self, df: DataFrame) -> DataFrame:
        """Return each row once per matching ``segment``, with the mean prediction of its models as ``pred``."""

        def score_segment(segment: str, model_set: ModelSet) -> DataFrame:
            ensemble = ModelSet(model_set.scaler, {"pred": Average(model_set.models)})
            return ensemble.score(df.filter(SEGMENTS[segment])).withColumn(
                "segment", F.lit(segment)
            )

        empty_df = df.filter("false").selectExpr("*", "0D AS pred", "'' AS segment")
        return union_all([empty_df, *starmap(score_segment, self.segments.items())])

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the bundle at ``path``."""
        arrays: dict[int, tuple[int, np.ndarray]] = {}
        forests: dict[StoredNodes, int] = {}
        metadata = json.loads(
            json.dumps(
                self,
                default=lambda component: _serialize_component(
                    component, arrays, forests
                ),
            )
        )
        arrays_df = create_small_df(
            spark,
            [(array_id, _to_bytes(array)) for array_id, array in arrays.values()],
            _ARRAY_SCHEMA,
        )

        def write_bundle(output_dir: str) -> None:
            if arrays:
                arrays_df.write.parquet(f"{output_dir}/{ARRAYS_DIR}")
            for forest, forest_id in forests.items():
                forest.table.write.parquet(f"{output_dir}/{FORESTS_DIR}/{forest_id}")
            manifest = {"arrays": len(arrays), "bundle": metadata}
            files.write_text(
                spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
            )

        sinks.publish(spark, path, write_bundle)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load a saved bundle. Raises ``FileNotFoundError`` if it is missing or incomplete."""
        if not files.exists(spark, f"{path}/{MANIFEST_FILE}"):
            raise FileNotFoundError(
                f"There is no saved model bundle at {path}; run the training job first"
            )
        manifest, arrays = files.read_text(spark, f"{path}/{MANIFEST_FILE}"), {}
        if files.exists(spark, f"{path}/{ARRAYS_DIR}"):
            array_rows = (
                spark.read.schema(_ARRAY_SCHEMA)
                .parquet(f"{path}/{ARRAYS_DIR}")
                .toArrow()
                .to_pylist()
            )
            arrays = {
                row["number"]: np.load(io.BytesIO(row["content"])) for row in array_rows
            }

        def deserialize_entry(entry: dict[str, Any]) -> object:
            if "@forest" not in entry:
                return _deserialize_component(entry, arrays)
            forest_dir = f"{path}/{FORESTS_DIR}/{entry['@forest']}"
            forest_df = (
                spark.read.schema(_FOREST_SCHEMA).parquet(forest_dir)
                if files.exists(spark, forest_dir)
                else None
            )
            if (
                forest_df is None
                or forest_df.agg(F.sum(F.length("nodes"))).first()[0]
                != entry["count"] * NODE_DTYPE.itemsize
            ):
                raise FileNotFoundError(
                    f"The model bundle at {path} has lost some of its trees"
                )
            return StoredNodes(forest_df, entry["count"])

        try:
            if num_missing := json.loads(manifest)["arrays"] - len(arrays):
                raise FileNotFoundError(
                    f"The model bundle at {path} has lost {num_missing} of its arrays"
                )
            return json.loads(manifest, object_hook=deserialize_entry)["bundle"]
        except (KeyError, TypeError) as error:
            raise ValueError(
                f"The model bundle at {path} lacks a model or scaler: {error}"
            ) from error


_COMPONENT_TYPES = {
    component_type.__name__: component_type
    for component_type in [
        Bundle,
        ModelSet,
        Scaler,
        Isotonic,
        *Forecaster.__subclasses__(),
        *Trees.__subclasses__(),
    ]
}


def _to_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _serialize_component(
    component: object,
    arrays: dict[int, tuple[int, np.ndarray]],
    forests: dict[StoredNodes, int],
) -> dict[str, Any]:
    """Encode a component for JSON. Arrays and stored forests are collected once each and referenced by ID."""
    if isinstance(component, StoredNodes):
        return {
            "@forest": forests.setdefault(component, len(forests)),
            "count": component.count,
        }
    if isinstance(component, np.ndarray):
        array_id, _ = arrays.setdefault(id(component), (len(arrays), component))
        return {"@array": array_id}
    if is_dataclass(component) and type(component).__name__ in _COMPONENT_TYPES:
        return {"@type": type(component).__name__, **vars(component)}
    raise TypeError(f"A bundle cannot hold a {type(component).__name__}")


def _deserialize_component(
    entry: dict[str, Any], arrays: Mapping[int, np.ndarray]
) -> object:
    if "@array" in entry:
        return arrays[entry["@array"]]
    return _COMPONENT_TYPES[entry.pop("@type")](**entry) if "@type" in entry else entry
