"""A hand-sized export with every kind of dirt the cleaning rules handle.

The invoice lines below are made up for the test: duplicated lines, a quoted
description with a comma and doubled quotes, accented text, a 0.001 price,
an empty country, a return, a zero quantity, zero, negative and NaN prices,
a junk date on an anonymous line and an ``NA`` customer.
"""

from __future__ import annotations

from pathlib import Path

GOLDEN_TEXT = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,2,12/1/2010 8:59,2.50,101,United Kingdom
1001,A1,RED MUG,2,12/1/2010 8:59,2.50,101,United Kingdom
1001,B2,"7"" TIN, BLUE",1,12/1/2010 9:00,10.00,101,United Kingdom
1002,A1,RED MUG,4,2/1/2011 9:15,2.50,102.0,United Kingdom
1003,C3,CAFÉ SET,3,1/31/2011 23:59,4.00,103,France
1004,D4,,1,2/1/2011 0:00,0.001,103,France
1005,A1,RED MUG,1,2/1/2011 10:00,2.50,104,
C1006,A1,RED MUG,-2,2/2/2011 10:00,2.50,101,United Kingdom
1007,A1,RED MUG,0,2/2/2011 11:00,2.50,101,United Kingdom
1008,E5,SAMPLE,1,2/2/2011 12:00,0,105,Germany
1009,F6,ADJUSTMENT,1,2/2/2011 13:00,-9.00,105,Germany
1010,A1,RED MUG,5,2/2/2011 14:00,NaN,106,EIRE
1011,A1,RED MUG,5,not a date,2.50,,Norway
1012,A1,RED MUG,5,2/2/2011 15:00,2.50,NA,Norway
"""

BOM = b"\xef\xbb\xbf"


def write_export(folder: Path, name: str = "export.csv", text: str = GOLDEN_TEXT, bom: bool = True) -> Path:
    """Write ``text`` as an ISO-8859-1 export, optionally after a UTF-8 byte-order mark."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_bytes((BOM if bom else b"") + text.encode("latin-1"))
    return path
