"""Model metadata documents: target, feature list and readable class names.

Documents are raw JSON text and may be malformed; a malformed or missing
document counts as empty.  Parsing runs in a vectorised pandas UDF on the
executors; only the one parsed document a job asks for reaches the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_TYPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType(), False),
        T.StructField("target", T.StringType(), True),
        T.StructField("features", T.ArrayType(T.StringType()), True),
        T.StructField("label_keys", T.ArrayType(T.StringType()), True),
        T.StructField("label_names", T.ArrayType(T.StringType()), True),
    ]
)


def _as_text(v) -> str:
    return v if isinstance(v, str) else json.dumps(v)


def parse_document(text: str | None) -> dict:
    """Parse one metadata document; anything but a JSON object is empty."""
    out = {"valid": False, "target": None, "features": None, "label_keys": None, "label_names": None}
    if text is None:
        return out
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return out
    if not isinstance(doc, dict):
        return out
    out["valid"] = True
    if isinstance(doc.get("target"), str):
        out["target"] = doc["target"]
    if isinstance(doc.get("features"), list):
        out["features"] = [_as_text(v) for v in doc["features"]]
    labels = doc.get("class_labels")
    if isinstance(labels, dict):
        out["label_keys"] = [str(k).strip() for k in labels.keys()]
        out["label_names"] = [_as_text(v) for v in labels.values()]
    return out


@F.pandas_udf(PARSED_TYPE)
def _parse_udf(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse_document(t) for t in texts], columns=[f.name for f in PARSED_TYPE.fields])


def model_meta_parse(model_meta: DataFrame) -> DataFrame:
    """One row per document: model_name, valid, target, features, label_keys, label_names."""
    return model_meta.select("model_name", _parse_udf(F.col("meta_json")).alias("p")).select("model_name", "p.*")


@dataclass
class ModelMeta:
    """One parsed document, held on the driver as literals for later projections."""

    target: str | None = None
    features: list[str] | None = None
    labels: dict[str, str] = field(default_factory=dict)

    def name_of(self, key: str) -> str:
        return self.labels.get(key, f"Profile {key}")


def load_model_meta(model_meta: DataFrame, model_name: str) -> ModelMeta:
    """The parsed document of one model (empty if absent or malformed)."""
    rows = model_meta_parse(model_meta.where(F.col("model_name") == model_name)).limit(1).collect()
    if not rows:
        return ModelMeta()
    r = rows[0]
    labels: dict[str, str] = {}
    if r["label_keys"] is not None:
        for k, v in zip(r["label_keys"], r["label_names"]):
            labels.setdefault(k, v)
    return ModelMeta(r["target"], list(r["features"]) if r["features"] is not None else None, labels)
