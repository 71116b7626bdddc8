"""Tests for the corpus jobs CLI."""

import pyarrow.parquet as pq
import pytest

from scorelab import cli
from scorelab.llm import jobs
from scorelab.llm.__main__ import main
from tests.support import read_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "find_near_duplicates" in help_text and all(
        name in help_text for name in cli.discover_jobs([jobs])
    )


def test_save_writes_full_result(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    main(
        ["filter_urls", "--data-dir", small_data, "--save", str(tmp_path / "verdicts")]
    )
    saved_ids = pq.read_table(tmp_path / "verdicts")["page_id"].to_pylist()
    assert sorted(saved_ids) == sorted(
        page["page_id"] for page in read_rows(small_data, "pages")
    )
