"""Writer identity: each state directory is owned by one job and has a unique writer name.

Every job numbers its batches from 0, and a file-based topic accepts each batch name only once.
Prefixing the writer name avoids collisions between jobs, while a retried batch keeps its name.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from verdictflow.runtime.folders import write_text_if_absent


class ForeignStateError(ValueError):
    """Raised when a state directory belongs to a different job or source."""


@dataclass(frozen=True)
class Writer:
    """The identity used by the owner of a state directory to publish batches."""

    name: str

    @classmethod
    def claim(
        cls, spark: SparkSession, state_dir: str, job: str, source: str = ""
    ) -> "Writer":
        """Claim a new state directory for ``job`` and ``source``, or resume one they own."""
        candidate = {
            "job": job,
            "source": source,
            "name": f"{job}-{uuid.uuid4().hex[:16]}",
        }
        owner = json.loads(
            write_text_if_absent(
                spark, f"{state_dir}/_owner.json", json.dumps(candidate)
            )
        )
        if (owner["job"], owner["source"]) != (job, source):
            owner_label = " on ".join(filter(None, (owner["job"], owner["source"])))
            raise ForeignStateError(
                f"{state_dir} holds the state of {owner_label}; choose a new folder"
            )
        return cls(owner["name"])

    def batch(self, batch_id: int | str) -> str:
        """Return the writer-prefixed path for a batch number or a name like ``day=2024-03-18``."""
        return f"writer={self.name}/{f'batch={batch_id}' if isinstance(batch_id, int) else batch_id}"
