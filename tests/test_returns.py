"""Returns matched to purchases, with expected rows worked out by hand."""

from tests.golden import GOLDEN_TEXT, write_export
from tillroll.operators.returns import match_returns_to_purchases
from tillroll.sources.landed import read_sales_csv

HEADER = GOLDEN_TEXT.splitlines()[0]
# Lines made up for the test.
LINES = """10,A,MUG,2,1/5/2024 10:00,2.5,17,France
11,A,MUG,2,1/6/2024 10:00,2.5,17.0,France
9,A,MUG,2,1/6/2024 10:00:00,2.5,17,France
12,A,MUG,2,1/8/2024 10:00,2.5,17,France
13,A,MUG,2,1/7/2024 10:00,0,17,France
14,B,MUG,2,1/7/2024 10:00,1,17,France
15,A,MUG,2,1/7/2024 10:00,1,18,France
16,A,MUG,2,not recorded,1,,France
C1,A,MUG,-1,1/7/2024 11:00,2.5,17,France
C1,A,MUG,-1,1/7/2024 11:00,2.5,17,France
C2,A,MUG,-3,1/6/2024 10:00,NaN,17,France
C3,A,MUG,-1,1/5/2024 9:59,2.5,17,France
C4,A,MUG,-1,#VALUE!,2.5,17,France
C5,NA,MUG,-1,1/9/2024 10:00,2.5,17,France
C6,A,MUG,-1,1/9/2024 10:00,2.5,,France
C7,B,MUG,-1,1/9/2024 10:00,2.5,17,France
"""


def test_latest_purchase_up_to_the_return(spark, workdir):
    write_export(workdir / "in", text=f"{HEADER}\n{LINES}")
    found = match_returns_to_purchases(read_sales_csv(spark, str(workdir / "in"))).collect()
    assert sorted((r.return_invoiceno, r.units, r.purchase_invoiceno or "-") for r in found) == [
        ("C1", 1, "9"), ("C1", 1, "9"), ("C2", 3, "9"), ("C3", 1, "-"), ("C4", 1, "-"), ("C5", 1, "-"), ("C7", 1, "14"),
    ]
    assert all((r.purchased_at is None) == (r.purchase_invoiceno is None) for r in found)
