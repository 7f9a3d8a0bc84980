"""Storage for row-level extracts, used by refreshes with separate fetch and compute passes.

The passes may run at different times and with different permissions: only the fetch pass needs
access to the operational tables.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.storage import SharedPath
from tallyboard.sources.versioned import VersionedTable


class MissingExtractError(LookupError):
    """Raised when the compute pass requests an extract that no fetch pass has completed."""


@dataclass(frozen=True)
class ExtractRequest:
    """The full specification of an extract. Identical requests share one stored copy."""

    name: str
    parameters: dict[str, str]
    schema: str

    @property
    def key(self) -> str:
        return _digest(json.dumps(asdict(self), sort_keys=True))


class ExtractStore:
    """Stores extracts as JSON files in `folder`, keyed by request hash."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)

    def write_manifest(self, requests: Sequence[ExtractRequest]) -> str:
        """Write a manifest of the extracts a run needs and return its path."""
        manifest_json = json.dumps(
            {request.key: asdict(request) for request in requests}, indent=1
        )
        manifest_path = SharedPath(
            self._spark, f"{self._folder}/manifests/{_digest(manifest_json)}.json"
        )
        if not manifest_path.exists():
            manifest_path.create_text(manifest_json)
        return str(manifest_path)

    def fetch(
        self, manifest_path: str, extract_fn: Callable[[ExtractRequest], DataFrame]
    ) -> list[ExtractRequest]:
        """Fetch and store the manifest's pending extracts, and return their requests."""
        manifest = json.loads(SharedPath(self._spark, manifest_path).read_text())
        requests = [ExtractRequest(**fields) for fields in manifest.values()]
        pending_requests = [request for request in requests if not self.has(request)]
        for request in pending_requests:
            self._table(request).overwrite(extract_fn(request))
        return pending_requests

    def has(self, request: ExtractRequest) -> bool:
        return self._table(request).exists()

    def read(self, request: ExtractRequest) -> DataFrame:
        """Read a stored extract using the request's schema."""
        if not self.has(request):
            raise MissingExtractError(
                f"The extract {request.name} {request.parameters} is not in {self._folder}; "
                "run the fetch pass first"
            )
        return self._table(request).read()

    def _table(self, request: ExtractRequest) -> VersionedTable:
        path = f"{self._folder}/extracts/{request.key}"
        return VersionedTable(self._spark, path, request.schema, file_format="json")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
