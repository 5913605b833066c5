"""Test reading files from disk and publishing results. The edge-case text is synthetic."""

from collections import Counter
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfwise.scratch import checkpoint, materialize, scratch_scope, get_shared_dir
from shelfwise.sources.lines import read_lines
from shelfwise.sources.publishing import (
    current_version,
    new_version,
    publish_table,
    read_published,
)
from tests.comparing import collect_row_counts


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def read_published_bytes(spark, path: str) -> bytes:
    version_dir = Path(urlparse(current_version(spark, path)).path)
    return b"".join(part.read_bytes() for part in sorted(version_dir.glob("part-*")))


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
def test_decodes_and_numbers_lines_regardless_of_split_size(
    spark, set_conf, tmp_path, split_bytes
):
    set_conf({"spark.sql.files.maxPartitionBytes": split_bytes})
    files = {
        "a.csv": [f"caf\xe9 {i}\x85\xff" if i % 7 else "" for i in range(200)],
        "b.csv": ["x"],
    }
    input_dir = tmp_path / "new delivery"
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_bytes("\r\n".join(lines).encode("latin-1"))

    numbered_lines = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    expected = [
        (line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)
    ]
    assert collect_row_counts(read_lines(spark, str(input_dir))) == Counter(expected)


@pytest.mark.parametrize("pattern, count", [("", 4), ("*.csv", 4), ("a b.csv", 1)])
def test_file_names_are_unescaped_and_sorted_by_code_point(
    spark, tmp_path, pattern, count
):
    names = ["a b.csv", "a!.csv", "a+%20.csv", "é.csv"]
    input_dir = tmp_path / "läte 100%"
    input_dir.mkdir()
    for name in names:
        (input_dir / name).write_text("x")
    lines = read_lines(spark, str(input_dir / pattern))
    expected = [(i + 1, name, 1, "x") for i, name in enumerate(names[:count])]
    assert sorted(lines.collect()) == expected
    assert any(path.endswith(".csv") for path in lines.inputFiles())


def test_warns_on_skipped_files_and_fails_on_changed_splits(spark, set_conf, tmp_path):
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_text("line\n" * 200)
    with pytest.warns(UserWarning, match="_b.csv"):
        lines = read_lines(spark, str(tmp_path))
    set_conf({"spark.sql.files.maxPartitionBytes": "300"})
    with pytest.raises(Exception, match="changed while it was read"):
        lines.collect()


def test_read_published_returns_latest_committed_version(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish_table(spark.range(1), path)
    publish_table(spark.range(2), path)
    with pytest.raises(InterruptedError), new_version(spark, path) as version_dir:
        spark.range(3).write.parquet(version_dir)
        raise InterruptedError
    assert read_published(spark, path).count() == 2
    publish_table(spark.range(4), path)
    assert read_published(spark, path).count() == 4


@pytest.mark.parametrize("keep", [materialize, checkpoint])
def test_scratch_scope_removes_only_its_own_tables(spark, keep):
    unscoped_df = keep(spark.range(3))
    with scratch_scope(spark):
        scoped_df = keep(spark.range(3))
        assert collect_row_counts(scoped_df) == collect_row_counts(unscoped_df)
    with pytest.raises(Exception, match="FileNotFound|FILE_NOT_EXIST"):
        scoped_df.collect()
    assert unscoped_df.count() == 3


def test_scratch_tables_are_written_to_shared_dir(spark):
    file_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
    assert file_path.is_relative_to(urlparse(get_shared_dir(spark)).path)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
