"""Fewer, larger files for tables that grow by many small loads."""

from __future__ import annotations

import math
from collections.abc import Sequence

from vitrine.plans.tables import PART, StoredTable

FILE_BYTES = 128 << 20


def compact(table: StoredTable, file_bytes: int = FILE_BYTES, partition_by: Sequence[str] = ()) -> int:
    """Merge the parts of `table` whose files are small into files of about `file_bytes`; returns how many parts.

    Large files are left alone, so a second run has nothing to do. Readers, loads that come in meanwhile and the
    record of loads already applied are safe, as with any merge; the small files stay until they are expired.
    """
    sizes = {part: table.size(part) for part in table.parts()}
    small = [part for part, (size, files) in sizes.items() if size < files * file_bytes / 2]
    wanted = math.ceil(sum(sizes[p][0] for p in small) / file_bytes)
    if sum(sizes[p][1] for p in small) <= wanted:
        return 0
    table.merge(table.read(small).drop(PART).coalesce(max(1, wanted)), small, partition_by)
    return len(small)
