"""Text files written again as files of even length hold exactly the lines they held before."""

from __future__ import annotations

from collections import Counter

from eventide.session import new_work_dir
from eventide.sources.files import compact_lines


def test_every_line_is_kept_as_it_is(spark):
    # Made-up lines: empty, padded with white space, with accents and repeated.
    lines = ["", " a ", "\tb", "Äé水", "same", "same"] * 40
    work = new_work_dir(spark, "compact")
    for name, part in (("one", lines[:200]), ("two", lines[200:])):
        spark.createDataFrame([(line,) for line in part], "value string").coalesce(1).write.text(f"{work}/in/{name}")
    rows = compact_lines(spark, f"{work}/in/*", f"{work}/out", 8).collect()
    assert Counter(row["line"] for row in rows) == Counter(lines)
    sizes = Counter(row["file_no"] for row in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 4
