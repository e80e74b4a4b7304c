"""The command-line runner on a file-source spec."""

import json
import os

import yaml

from quayside.__main__ import main


def test_load_then_state(spark, sf_dir, tmp_path, capsys):
    spec = {
        "job": "cli_ledger",
        "source": {"path": f"{sf_dir}/ledger_entries.parquet"},
        "target": {"path": str(tmp_path / "bronze"), "stamp_column": "ingested_at"},
        "incremental": {"column": "last_updated"},
        "state_path": str(tmp_path / "state"),
    }
    path = tmp_path / "spec.yaml"
    path.write_text(yaml.safe_dump(spec))
    assert main(["load", str(path)], spark=spark) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["rows"] > 0 and first["mark_origin"] == "initial"
    main(["load", str(path)], spark=spark)
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert second["rows"] == 0 and second["mark_origin"] == "target"
    main(["state", str(tmp_path / "state")], spark=spark)
    state = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert state["job"] == "cli_ledger" and state["rows"] == 0
