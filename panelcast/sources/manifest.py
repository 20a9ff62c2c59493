"""A small, atomically updated manifest that records the current contents of a directory of tables.

Writes alternate between two files, and the name of an empty marker file identifies the current one. Renaming the
marker commits a change, so a crash at any point leaves either the old manifest or the new one. Read cost does not
grow with the number of commits. Concurrent readers are supported, but only one writer at a time.
"""

import json

from pyspark.sql import SparkSession

from panelcast.sources.files import Location

_GENERATION_PREFIX = "_generation-"


class Manifest:
    """The JSON manifest of ``folder``. Its file names start with an underscore, so Spark readers ignore them."""

    def __init__(self, spark: SparkSession, folder: str, name: str = "manifest"):
        self._folder = Location(spark, folder)
        self._name = name

    def read(self) -> dict:
        """Return the last committed manifest, or an empty dict if there is none."""
        generation = self._generation()
        return (
            json.loads(self._folder.read_text(self._file(generation)))
            if generation
            else {}
        )

    def commit(self, contents: dict) -> None:
        """Atomically replace the manifest contents."""
        previous = self._generation()
        self._folder.write_text(self._file(previous + 1), json.dumps(contents))
        if not previous:
            self._folder.touch(f"/{_GENERATION_PREFIX}0")
        self._folder.rename(
            f"/{_GENERATION_PREFIX}{previous}", f"/{_GENERATION_PREFIX}{previous + 1}"
        )

    def _generation(self) -> int:
        return max(
            (
                int(name.removeprefix(_GENERATION_PREFIX))
                for name in self._folder.names(f"/{_GENERATION_PREFIX}*")
            ),
            default=0,
        )

    def _file(self, generation: int) -> str:
        return f"/_{self._name}-{generation % 2}"
