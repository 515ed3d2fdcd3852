"""Profile documents written to files and read back (all documents made up)."""

import os

from spanline import jobs
from spanline.sources.external import import_profiles, read_documents, write_documents

# Deliberately broken and odd texts, made up for this test.
DOCUMENTS = [
    ("0001", '{"firstName": "Ann",\r\n "lastName": "Lee",\n "likesChineseFood": true, "numberOfDisplays": 2}'),
    ("0002", '{"firstName": "Bo'),
    ("0003", ""),
    ("0004", '{"firstName": "Zoë   \U0001f600 \\" \\\\", "lastName": null}'),
    ("0005", "two\nlines\r\nand a tab\t\x00\x1e"),
    ("0006", None),
]


def written(spark, tmp_path):
    path = str(tmp_path / "documents")
    write_documents(spark.createDataFrame(DOCUMENTS, "empl_id string, document string"), path)
    return path


def test_documents_come_back_unchanged(spark, tmp_path):
    back = {row.empl_id: row.document for row in read_documents(spark, written(spark, tmp_path)).collect()}
    assert back == dict(DOCUMENTS[:5])


def test_broken_documents_are_set_aside(spark, tmp_path):
    path, broken = written(spark, tmp_path), str(tmp_path / "broken")
    with open(os.path.join(path, "part-damaged.json"), "w") as file:
        file.write('{"empl_id": "0007", "docu\n')
    rows = {row.empl_id: row for row in import_profiles(spark, path, broken).collect()}
    assert {name: row.broken_text for name, row in rows.items()} == {
        "0001": None, "0002": DOCUMENTS[1][1], "0003": "", "0004": None, "0005": DOCUMENTS[4][1], None: '{"empl_id": "0007", "docu'}
    assert rows["0001"][1:6] == ("Ann", "Lee", True, 2, True)
    assert rows["0004"].first_name == 'Zoë   \U0001f600 " \\'
    aside = {row.empl_id: row.broken_text for row in spark.read.parquet(broken).collect()}
    assert aside == {name: row.broken_text for name, row in rows.items() if not row.is_valid}


def test_valid_rows_equal_those_parsed_in_place(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, folder)
        fields = ["empl_id", "first_name", "last_name", "likes_chinese_food", "number_of_displays", "is_valid"]
        imported, parsed = jobs.profile_documents_import(spark, folder), jobs.profile_json_parse(spark, folder)
        assert sorted(map(repr, imported.where("is_valid").select(fields).collect())) == sorted(map(repr, parsed.where("is_valid").select(fields).collect()))
        assert imported.count() == spark.read.parquet(f"{folder}/employee.parquet").where("prfl_json is not null").count()
