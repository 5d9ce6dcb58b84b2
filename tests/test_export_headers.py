"""Exports are read by header name: column order, byte-order marks and odd file names do not matter."""

import pytest

from tests.golden import BOM
from tillroll.operators.cleaning import clean_lines
from tillroll.sources.landed import read_sales_csv

# Lines made up for the test.
PLAIN = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,A,MUG,2,1/5/2024 10:00,2.5,17,France\n"
TURNED = "COUNTRY,Quantity,StockCode,Note,Description,InvoiceDate,UnitPrice,CustomerID,InvoiceNo\nSpain,3,B,x,\"CUP, RED\",1/6/2024 10:00,1.5,18,2\n"


def save(folder, name, text, mark=False):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes((BOM if mark else b"") + text.encode("latin-1"))


@pytest.mark.parametrize("multiline", [False, True])
def test_orders_and_marks_may_differ_within_a_folder(spark, workdir, multiline):
    for i, (text, mark) in enumerate([(PLAIN, False), (PLAIN, True), (TURNED, True), (TURNED, False)]):
        save(workdir / "in", f"export {i} [x]+%7B*.csv", text, mark)
    save(workdir / "in", "empty.csv", "")
    found = read_sales_csv(spark, str(workdir / "in"), multiline=multiline, key_root=str(workdir / "in")).collect()
    assert sorted(tuple(row)[:9] for row in found) == [
        ("1", "A", "MUG", 2, "1/5/2024 10:00", 2.5, 17.0, "France", "export 0 [x]+%7B*.csv"),
        ("1", "A", "MUG", 2, "1/5/2024 10:00", 2.5, 17.0, "France", "export 1 [x]+%7B*.csv"),
        ("2", "B", "CUP, RED", 3, "1/6/2024 10:00", 1.5, 18.0, "Spain", "export 2 [x]+%7B*.csv"),
        ("2", "B", "CUP, RED", 3, "1/6/2024 10:00", 1.5, 18.0, "Spain", "export 3 [x]+%7B*.csv"),
    ]


def test_a_missing_column_is_named(spark, workdir):
    save(workdir / "in", "good.csv", PLAIN)
    save(workdir / "in", "short.csv", PLAIN.replace("Country", "Land"))
    with pytest.raises(ValueError, match=r"lacks columns \['country'\].*short.csv"):
        read_sales_csv(spark, str(workdir / "in"))


@pytest.mark.parametrize("missing", ["", "NA", "NULL"])
def test_a_kept_line_without_a_date_stays(spark, workdir, missing):
    save(workdir / "in", "a.csv", PLAIN.replace("1/5/2024 10:00", missing))
    row = clean_lines(read_sales_csv(spark, str(workdir / "in"))).first()
    assert (row.invoiceno, row.invoicedate) == ("1", None)
