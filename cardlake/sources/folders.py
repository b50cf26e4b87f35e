"""Tables made of folders, of which a list says which ones count.

Every write goes to a new folder and shows only when a new list names it. A list is
one small file, put in place as a whole, so readers see all of a write or nothing,
and one step can take rows out of a table's folders and put others in. The newest
list counts. Folders that it no longer names stay on disk for readers that started
earlier; ``unused`` lists them for whoever cleans up.

One job writes to a table at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.session import file_names, folder_bytes, read_text, write_text

LISTS = "_lists"
FOLDER = "folder"


@dataclass(frozen=True)
class Part:
    """One folder of a table, the loads whose rows it holds, its size and what kind of rows these are."""

    folder: str
    loads: tuple[str, ...]
    size: int
    kind: str = "rows"


class ListedFolders:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def newest(self) -> int:
        """The number of the newest list, 0 if there is none."""
        numbers = [int(name) for name in file_names(self.spark, f"{self.location}/{LISTS}") if name.isdigit()]
        return max(numbers, default=0)

    def parts(self) -> list[Part]:
        newest = self.newest()
        if not newest:
            return []
        lines = read_text(self.spark, f"{self.location}/{LISTS}/{newest:012d}").splitlines()
        return [Part(**{**entry, "loads": tuple(entry["loads"])}) for entry in map(json.loads, lines)]

    def loads(self) -> set[str]:
        return {load for part in self.parts() for load in part.loads}

    def write(self, rows: DataFrame, loads: tuple[str, ...], partition: str | None = None, kind: str = "rows") -> Part:
        """Write rows to a new folder, which does not show yet."""
        folder = f"{FOLDER}={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(partition) if partition else rows.write
        writer.parquet(f"{self.location}/{folder}")
        return Part(folder, loads, folder_bytes(self.spark, f"{self.location}/{folder}"), kind)

    def publish(self, parts: list[Part]) -> None:
        """From now on the table consists of ``parts``."""
        text = "\n".join(json.dumps(asdict(part)) for part in parts)
        write_text(self.spark, f"{self.location}/{LISTS}/{self.newest() + 1:012d}", text)

    def read(self, parts: list[Part], schema: StructType) -> DataFrame:
        """The rows of ``parts``, of which there must be one at least."""
        found = self.spark.read.schema(schema).option("basePath", self.location).parquet(*self.paths(parts))
        return found.select(*schema.names)

    def paths(self, parts: list[Part]) -> list[str]:
        return [f"{self.location}/{part.folder}" for part in parts]

    def unused(self) -> list[str]:
        """Folders that the table no longer consists of, or that a crashed write left."""
        known = {part.folder for part in self.parts()}
        return sorted(f"{self.location}/{name}" for name in file_names(self.spark, self.location) if name.startswith(f"{FOLDER}=") and name not in known)
