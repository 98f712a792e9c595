"""Compaction that keeps reads fast for long-lived tables that gain a file or version with every batch."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from stopline.sources.storage import Location, draft_of

PARTS_PER_SUMMARY = 16
_COVERS = "_covers.json"

# Reads the required data, such as the key columns, from the parts at the given paths.
Reader = Callable[[list[str]], DataFrame]


class SummarisedFolder:
    """A directory's ``parts`` (files or versions) and the compacted summaries read in place of most of them.

    Summaries are stored in a subdirectory that Spark readers ignore, and are merged like carries in a binary counter.
    The number of active summaries therefore grows logarithmically over time, and no part is modified or deleted.
    """

    def __init__(self, folder: Location, name: str, parts: Iterable[str]):
        self._folder = folder
        self._home = folder / f"_{name}"
        self._newest = max(
            (int(name) for name in self._home.names() if name.isdigit()), default=0
        )
        self._covers = {
            summary_id: json.loads((self._at(summary_id) / _COVERS).read())
            for summary_id in _active_summary_ids(self._newest)
        }
        self._loose = sorted(set(parts).difference(*self._covers.values()))

    def loose_paths(self) -> list[str]:
        return [f"{self._folder.path}/{part}" for part in self._loose]

    def summary_paths(self) -> list[str]:
        return [self._at(summary_id).path for summary_id in self._covers]

    def catch_up(
        self,
        read_parts: Reader,
        merge: Callable[[DataFrame], DataFrame],
        **options: object,
    ) -> None:
        """Once enough parts accumulate, compact them with ``merge`` and write a summary using Parquet ``options``."""
        if len(self._loose) < PARTS_PER_SUMMARY:
            return
        new_id = self._newest + 1
        superseded_ids = sorted(self._covers.keys() - set(_active_summary_ids(new_id)))
        df = _union_with_summaries(
            [self._at(old_id).path for old_id in superseded_ids],
            read_parts(self.loose_paths()),
        )
        with draft_of(self._at(new_id)) as staging_dir:
            merge(df).write.options(**options).parquet(staging_dir.path)
            covered_parts = [
                *(
                    part
                    for old_id in superseded_ids
                    for part in self._covers.pop(old_id)
                ),
                *self._loose,
            ]
            (staging_dir / _COVERS).write(json.dumps(covered_parts).encode())
        self._newest, self._covers[new_id], self._loose = new_id, covered_parts, []

    def _at(self, summary_id: int) -> Location:
        return self._home / str(summary_id)


def read_with_summaries(
    folders: Sequence[SummarisedFolder], read_parts: Reader
) -> DataFrame:
    """Union the summaries of ``folders`` with their uncompacted parts, which are loaded by ``read_parts``."""
    uncompacted_df = read_parts(
        [path for folder in folders for path in folder.loose_paths()]
    )
    return _union_with_summaries(
        [path for folder in folders for path in folder.summary_paths()], uncompacted_df
    )


def _union_with_summaries(summary_paths: list[str], df: DataFrame) -> DataFrame:
    return (
        df.union(df.sparkSession.read.schema(df.schema).parquet(*summary_paths))
        if summary_paths
        else df
    )


def _active_summary_ids(summary_id: int) -> Iterator[int]:
    """Yield the IDs active as of ``summary_id`` by repeatedly clearing the lowest set bit, e.g. 13, 12, 8."""
    while summary_id:
        yield summary_id
        summary_id &= summary_id - 1
