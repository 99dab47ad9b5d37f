"""Synthetic files for a small landing directory. `BROKEN_FILES` contains deliberately corrupt records."""

from tests.support import day, make_settlement

CLEAN_FILES = {
    "payments_source_a_1.csv": [
        "header",
        "T1,1/1/2026,A1 ,Bakery,10.00,gbp,chip,settled",
    ],
    "payments_source_b_1.csv": [
        "header",
        "B1,2026-01-02,A1,Bakery,250,GBP,CARD,SETTLED",
        "B2,2026-01-02,A1,Bakery,,GBP,CARD,",
    ],
    "payments_source_b_holiday.csv": ["header"],
    "accounts.csv": ["header", "A1,Test Ltd,Wales,1/1/2020,A"],
    "settlements_1.json": [
        make_settlement("S1", False, on=day(1), gross=100)["payload"],
        make_settlement("S2", True, on=day(11))["payload"],
    ],
}

BROKEN_FILES = {
    "payments_source_a_2.csv": [
        "header",
        "T2,2/1/2026,A1,Bakery,5.00,GBP,chip,disputed",
        "T3,cut",
        "T3,cut",
    ],
    "payments_source_b_settlements.csv": [
        "header",
        "B3,2026-01-03,A1,Bakery,100,GBP,CARD,SETTLED",
    ],
}

# Names that file readers commonly skip or misread. All these files are plain text.
EDGE_CASE_FILE_NAMES = (
    "_accounts.csv",
    ".accounts.csv",
    "accounts.csv._COPYING_",
    "accounts.csv.gz",
    "accounts_10:00{1}*",
)
