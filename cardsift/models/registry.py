"""File-based registry of versioned, immutable model exports."""

import json
import re

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cardsift.models.model import LABEL, FraudModel
from cardsift.schemas import MODEL_INPUTS
from cardsift.session import prepare
from cardsift.sources.files import Location

_MANIFEST = "manifest.json"
_PIPELINE = "pipeline"


class Registry:
    """Stores exports in directories `v1`, `v2`, etc. Each export's manifest is written last."""

    def __init__(self, spark: SparkSession, path: object):
        self.folder = Location(prepare(spark), path)

    def versions(self) -> list[int]:
        """Return all version numbers in ascending order, including incomplete exports."""
        return sorted(
            int(name[1:]) for name in self.folder.names() if re.fullmatch(r"v\d+", name)
        )

    def export(self, model: FraudModel) -> int:
        """Save a model under the next version number and return that number."""
        version = max(self.versions(), default=0) + 1
        pipeline_dir = self.folder / f"v{version}/{_PIPELINE}"
        model.pipeline.save(str(pipeline_dir))
        # Exclude checksum and marker files from the manifest, since copy tools may drop them.
        file_sizes = {
            p: size for p, size in pipeline_dir.file_sizes().items() if "/part-" in p
        }
        manifest = {
            "version": version,
            "model_type": model.kind,
            "inputs": MODEL_INPUTS,
            "label": LABEL,
            "files": file_sizes,
        }
        (self.folder / f"v{version}/{_MANIFEST}").create(json.dumps(manifest, indent=2))
        return version

    def manifest(self, version: int) -> dict | None:
        """Return the manifest if it exists and all listed files match their sizes, else None."""
        version_dir = self.folder / f"v{version}"
        if not (version_dir / _MANIFEST).exists():
            return None
        manifest = json.loads((version_dir / _MANIFEST).read_text())
        is_complete = (
            manifest["files"].items() <= (version_dir / _PIPELINE).file_sizes().items()
        )
        return manifest if is_complete else None

    def load(self, version: int | None = None) -> FraudModel:
        """Load the given version or, by default, the latest complete one."""
        for candidate in reversed(self.versions()) if version is None else [version]:
            if manifest := self.manifest(candidate):
                pipeline = PipelineModel.load(f"{self.folder}/v{candidate}/{_PIPELINE}")
                return FraudModel(manifest["model_type"], pipeline, manifest["version"])
        requested = "any version" if version is None else f"version {version}"
        raise FileNotFoundError(
            f"{self.folder} holds no complete export of {requested}"
        )
