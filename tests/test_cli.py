"""The command line runs named queries and loads."""

from funnelhouse.__main__ import find_query, main


def test_query_lookup_and_show(spark, sf0001, capsys):
    assert find_query("daily_risk_scores").__name__ == "daily_risk_scores"
    main(["query", "core_kpis", "--tables", sf0001, "--show", "1"])
    out = capsys.readouterr().out
    assert "total_events" in out and "active_leads" in out


def test_ingest_command(spark, sf0001, capsys):
    main(["ingest", "--tables", sf0001, "--run-id", "cli-1", "--now", "2025-12-01 00:00:00"])
    out = capsys.readouterr().out
    assert "status='SUCCESS'" in out
