"""The lender's data model: keys, label, history tables and value conventions."""

from dataclasses import dataclass

APPLICANT_KEY = "sk_id_curr"
ID_COLUMNS = (APPLICANT_KEY, "sk_id_prev", "sk_id_bureau")

# 0 is a repaid loan, 1 a default.
LABEL = "target"

TRAIN_TABLE = "application_train"
TEST_TABLE = "application_test"

# Risk scores from external agencies; higher is riskier.
RISK_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")

# Sentinel in days_employed for applicants without employment (about 1,000 years in the future).
EMPLOYMENT_SENTINEL = 365243
SENTINEL_FLAG = "days_employed_anom"

# Key columns of an uploaded feature matrix.
ROW_ID = "row_id"
UPLOAD_ID = "upload_id"


@dataclass(frozen=True)
class HistoryTable:
    """A table with multiple rows per applicant, and the column prefix of its derived features."""

    name: str
    prefix: str
    loan_id: str


BUREAU = HistoryTable("bureau", "bureau_", "sk_id_bureau")
PREVIOUS = HistoryTable("previous_application", "prev_", "sk_id_prev")
POS_CASH = HistoryTable("pos_cash_balance", "pos_", "sk_id_prev")
INSTALLMENTS = HistoryTable("installments_payments", "insta_", "sk_id_prev")
CREDIT_CARD = HistoryTable("credit_card_balance", "credit_", "sk_id_prev")

HISTORY = (BUREAU, PREVIOUS, POS_CASH, INSTALLMENTS, CREDIT_CARD)
HISTORY_TABLES = tuple(table.name for table in HISTORY)
TRAINING_TABLES = (TRAIN_TABLE, *HISTORY_TABLES)
SOURCE_TABLES = (TRAIN_TABLE, TEST_TABLE, *HISTORY_TABLES)
