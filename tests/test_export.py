"""Loading a CSV export: texts come back unchanged, lines that do not fit are kept aside."""

from datetime import datetime

from cohortlens.sources import SCHEMAS, read_latest
from cohortlens.sources.export import load_export


def test_export_round_trip(spark, tmp_path):
    # Made-up lines: awkward texts, an empty field, wrong types, a missing field.
    for name, schema in SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + "\n")
    (tmp_path / "item_dictionary.csv").write_bytes((
        'itemid,label,category,linksto,unitname\n'
        '1," Größe, ""A""\r\nline\\",,x,""\n'
        '1," Größe, ""A""\r\nline\\",,x,""\n'
        'one,b,c,d,e\n'
        '3,b,c\n').encode())
    (tmp_path / "patients.csv").write_text(
        "subject_id,gender,dob,dod\n7,M ,2050-01-02T03:04:05.000006,\n8,F,2050-01-02 00:00:00,unknown\n")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_export(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert len(report) == sum(len(s.names) for s in SCHEMAS.values())
    assert report["item_dictionary", "label"] == (2, 2, 0, 1)
    assert report["item_dictionary", "unitname"] == (2, 2, 2, 0)
    assert report["patients", "dod"] == (1, 1, 1, 0)
    assert report["lab_events", "value"] == (0, 0, 0, 0)

    items = read_latest(spark, str(tmp_path / "out" / "item_dictionary")).collect()
    assert [tuple(r) for r in items] == [(1, ' Größe, "A"\r\nline\\', None, "x", None)] * 2
    patient = read_latest(spark, str(tmp_path / "out" / "patients")).first()
    assert tuple(patient) == (7, "M ", datetime(2050, 1, 2, 3, 4, 5, 6), None)
    lines = {tuple(r) for r in read_latest(spark, str(tmp_path / "out" / "rejected_lines")).collect()}
    assert lines == {("item_dictionary", "one,b,c,d,e"), ("item_dictionary", "3,b,c"),
                     ("patients", "8,F,2050-01-02 00:00:00,unknown")}
