from dailymart.operators import checks
from dailymart.sources.drops import normalise_drop


def test_generic_rules(spark):
    # Invented drop rows breaking one rule each.
    raw = spark.createDataFrame(
        [
            ("2024-03-05.csv", "7", "a", "b", "c", "2024-03-05"),
            ("2024-03-05.csv", " 7", "a", "b", "c", "2024-03-05"),
            ("2024-03-05.csv", "NA", "a", "b", "c", "2024-03-05"),
            ("2024-03-05.csv", "abc", "a", "b", "c", "2024-3-5"),
            ("2024-03-06.csv", "7", "a", "b", "c", None),
        ],
        "file_name string, id string, address string, city string, zip string, created_at string",
    )
    norm = normalise_drop(raw)
    assert [r["id_text"] for r in checks.required_violations(norm, ["id_value"]).collect()] == ["NA"]
    dups = checks.unique_key_violations(norm, "id", by=("file_name",)).collect()
    assert [(r["file_name"], r["id"], r["n_rows"]) for r in dups] == [("2024-03-05.csv", 7, 2)]
    wrong = checks.batch_date_violations(norm, "created_text", norm["date_text"]).collect()
    assert sorted(r["id_text"] for r in wrong) == ["7", "abc"]
    violations = {(r["file_name"], r["id_text"], r["rule"]): r["n_rows"] for r in checks.drop_violations(norm).collect()}
    assert violations == {
        ("2024-03-05.csv", "7", "duplicate"): 1,
        ("2024-03-05.csv", " 7", "duplicate"): 1,
        ("2024-03-05.csv", "NA", "required"): 1,
        ("2024-03-05.csv", "abc", "not_integer"): 1,
        ("2024-03-05.csv", "abc", "wrong_date"): 1,
        ("2024-03-06.csv", "7", "wrong_date"): 1,
    }
    status = {r["file_name"]: (r["n_rows"], r["n_ids"], r["violating_rows"], r["accepted"]) for r in checks.drop_batch_status(norm).collect()}
    assert status == {"2024-03-05.csv": (4, 1, 4, False), "2024-03-06.csv": (1, 1, 1, False)}
