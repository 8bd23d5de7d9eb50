from mixwell.plans import archive
from tests import brute_force
from tests.helpers import assert_rows, group_by_key


def _parse_reports(tables) -> dict[int, brute_force.Report | None]:
    return {
        report_id: brute_force.parse_report(
            {row["line_no"]: row["line_text"] for row in rows}
        )
        for report_id, rows in group_by_key(tables["report_lines"], "report_id").items()
    }


def test_import_report_models(spark, tables, tmp_path):
    reports = _parse_reports(tables)
    expected = [
        (i, *cell)
        for i, report in reports.items()
        if report
        for cell in report.model.cells()
    ]
    result = archive.import_report_models(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=4, rel=0, abs=0)
    expected_rejected = [
        (report_id,) for report_id, report in reports.items() if report is None
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("report_id"),
        expected_rejected,
        key=1,
    )


def test_audit_report_labels(spark, tables):
    expected = []
    for report_id, report in _parse_reports(tables).items():
        metrics = [None] * 6
        if report:
            model, x, labels, n_bad_lines = report
            n_mismatches = (model.clusters(x) != labels).sum()
            metrics = (
                *model.means.shape,
                len(x),
                n_bad_lines,
                n_mismatches,
                model.log_density(x).sum(),
            )
        expected.append((report_id, report is not None, *metrics))
    assert_rows(archive.audit_report_labels(spark, tables.folder), expected, key=1)


def test_refit_saved_reports(spark, tables):
    expected = []
    for report_id, report in _parse_reports(tables).items():
        if report and report.labels:
            log_likelihoods = brute_force.run_em(
                report.points, report.model, 6, 50, reg=0.01, floor=1e-9
            ).totals
            expected.append(
                (
                    report_id,
                    len(report.labels),
                    len(log_likelihoods) - 1,
                    log_likelihoods[0],
                    log_likelihoods[-1],
                )
            )
    assert_rows(archive.refit_saved_reports(spark, tables.folder), expected, key=1)
