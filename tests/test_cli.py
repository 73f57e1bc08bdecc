"""Tests for the CLI and config-driven deployments."""

import json

import pytest

from rosterline.cli import main
from rosterline.deployment import Deployment
from rosterline.plans import get_all_jobs
from rosterline.plans.shared_sql import parse_date_prefix
from rosterline.sources.stores import open_table
from rosterline.sources.tables import read_table
from tests.made_up import BASE_TIME, append_rows, make_message, make_profile
from tests.support import (
    SQL,
    assert_matches_sql,
    to_row_multiset,
    read_all_parquet_as_text,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("rosterline.cli.build_session", lambda master: spark)


def test_list_prints_all_jobs(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}(" in stdout for name in get_all_jobs())


def test_job_runs_with_typed_settings(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "retention_expiry",
            odd_dir,
            "--set",
            "as_of=2021-01-10",
            "--set",
            "days=10",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    expected_sql = f"FROM user_profiles WHERE {parse_date_prefix('inscription')} >= DATE '2020-12-31'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), expected_sql, odd_dir
    )


def test_unknown_setting_is_rejected_before_job_runs(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "retention_expiry", odd_dir, "--set", "weeks=3"])
    assert "days" in capsys.readouterr().err


def test_publish_ingest_and_dashboard_end_to_end(spark, odd_dir, tmp_path):
    config_path = tmp_path / "system.toml"
    sections = [
        f'[{name}]\nkind = "folder"\npath = "{tmp_path / name}"'
        for name in ("topic", "accounts", "collection")
    ]
    config_path.write_text(
        "\n".join(
            [
                f'checkpoint = "{tmp_path / "checkpoint"}"',
                *sections,
                '[preview]\nkind = "console"',
            ]
        )
    )
    for _ in range(2):
        main(["publish", str(config_path), odd_dir])
        main(["ingest", str(config_path)])
    main(["dashboard", str(config_path), "--save", str(tmp_path / "charts")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "charts")).drop("sort_no"),
        SQL["responses_to_dashboard"],
        odd_dir,
    )


def test_ingest_supports_deduplication_unpacked_messages_and_data_minimisation(
    spark, tmp_path
):
    pretty_json = json.dumps(
        {"results": [make_profile("a", "ana@mail.example")]}, indent=2
    )
    append_rows(
        tmp_path,
        "profile_messages",
        [make_message(0, pretty_json), make_message(1, pretty_json)],
    )
    settings = {
        "checkpoint": str(tmp_path / "checkpoint"),
        "packed": False,
        "drop_resent": True,
        "topic": {"kind": "folder", "path": tmp_path / "profile_messages.parquet"},
        "collection": {
            "kind": "folder",
            "path": tmp_path / "collection",
            "minimised": True,
        },
    }
    deployment = Deployment(spark, settings)
    deployment.start_ingest().awaitTermination()
    assert to_row_multiset(deployment.dashboard()) == {
        ("email_domain_counts", "mail.example", 1, 1): 1
    }
    assert "ana@" not in read_all_parquet_as_text(tmp_path / "collection")


def test_erasure_applies_to_all_configured_stores(spark, tmp_path):
    profiles = [
        make_profile("gone", "gone@mail.example", "Secretia"),
        make_profile("stays", "stays@mail.example", "Veld"),
    ]
    append_rows(tmp_path, "profile_messages", [make_message(0, profiles)])
    request = {
        "request_id": 1,
        "kind": "erasure",
        "profile_id": "gone",
        "received_at": BASE_TIME,
    }
    append_rows(tmp_path, "subject_requests", [request])
    stores = {
        name: {"kind": "folder", "path": tmp_path / name}
        for name in ("accounts", "collection", "preview")
    }
    topic = {"kind": "folder", "path": tmp_path / "profile_messages.parquet"}
    deployment = Deployment(
        spark, {"checkpoint": str(tmp_path / "checkpoint"), "topic": topic, **stores}
    )
    deployment.start_ingest().awaitTermination()

    assert deployment.erase(read_table(spark, tmp_path, "subject_requests")) == []
    for name in stores:
        assert to_row_multiset(
            open_table(spark, tmp_path / name).read().select("country")
        ) == {("Veld",): 1}
        assert "Secretia" not in read_all_parquet_as_text(tmp_path / name)


@pytest.mark.parametrize(
    "settings",
    [
        {"chekpoint": "x"},
        {"checkpoint": "x"},
        {"checkpoint": "x", "accounts": {"kind": "mongodb"}},
    ],
)
def test_invalid_config_is_rejected(spark, settings):
    with pytest.raises(ValueError):
        Deployment(spark, settings).start_ingest()
