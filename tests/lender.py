"""Input tables for the tests. All values are synthetic, and some are deliberately corrupted."""

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.domain import HISTORY_TABLES, SOURCE_TABLES
from tests import brute_force

EDGE_CASE_STRINGS = [
    "",
    " ",
    "MISSING",
    "In Arrears",
    "in-arrears",
    'it\'s \\ `odd`, "very"',
    "${spark.app.name}",
    "two\nlines",
    "\U0001f3e6",
    "～",
]

EDGE_CASE_FILES = [
    "",
    "sk_id_curr",
    "sk_id_curr,sk_id_curr,target\n1,x,+1\n\n 2 ,3, 0 \r\n3,,2147483648\n4.0,,1\n",
    'amt_credit,"sk_id_curr",occupation_type\n1e3,5,"a,""b"""\n.5,6,a"b\n1e999,7\n1d,8\n"NA",9,"',
    "sk_id_curr,occupation_type,days_birth\n9223372036854775808\n10,back\\slash, \n11, NA,-0\n,,\n",
    'sk_id_curr,na"me\n12,x\n',
]

_NON_NULL_COLUMNS = {"target", "row_id", "upload_id", "uploaded_at"}


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def write(data_dir: Path, name: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, corrupting about 10% of eligible values (1% in ``scoring_uploads``)."""
    rng = np.random.default_rng(7)
    for name in (*SOURCE_TABLES, "scoring_uploads"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rate = 0.01 if name == "scoring_uploads" else 0.1
        columns = {
            field.name: _corrupt_column(table, field, rate, rng)
            for field in table.schema
        }
        if name in HISTORY_TABLES:
            keys = table["sk_id_curr"].to_numpy().copy()
            keys[::3] = keys.min()
            columns["sk_id_curr"] = keys
            with_duplicates = pa.table(columns).take([*range(len(keys)), *[1] * 20])
            columns = dict(zip(with_duplicates.column_names, with_duplicates.columns))
        write(target_dir, name, columns)

    files = pq.read_table(f"{source_dir}/application_files.parquet")
    rows = files.to_pylist()
    rows += [
        {**rows[0], "file_id": file_id, "content": text}
        for file_id, text in enumerate(EDGE_CASE_FILES)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, files.schema),
        target_dir / "application_files.parquet",
    )
    for name in ("saved_features", "saved_folds", "saved_trees"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet")[::-1],
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _corrupt_column(
    table: pa.Table, field: pa.Field, rate: float, rng: np.random.Generator
) -> pa.Array:
    values = table[field.name].to_pylist()
    if field.name not in _NON_NULL_COLUMNS and not field.name.startswith("sk_id_"):
        replacements = {
            pa.string(): [None, *EDGE_CASE_STRINGS],
            pa.float64(): [None, float("nan"), 0.0, 0.5, -2.0, 3.0],
            pa.int64(): [None, 0, 365, -365],
        }[field.type]
        for index in np.flatnonzero(rng.random(len(values)) < rate):
            values[index] = replacements[rng.integers(len(replacements))]
    return pa.array(values, field.type)


def _log_odds(score, delinquency, contract_type):
    return 6 * score + 4 * delinquency + (contract_type == "card") - 7


def generate_dataset(data_dir: Path, num_train: int = 1500, num_test: int = 200) -> str:
    """Write a synthetic dataset where defaults depend on ext_score_1, contract type and POS days past due."""
    rng = np.random.default_rng(11)
    num_applicants = num_train + num_test
    ids = 5_000_000_000 + 3 * np.arange(num_applicants)
    score, delinquency = rng.random((2, num_applicants))
    contract_type = rng.choice(
        np.array(["term loan", "term-loan", "Card", "card", None]), num_applicants
    )
    log_odds = _log_odds(score, delinquency, contract_type)

    def with_nulls(values: np.ndarray) -> pa.Array:
        return pa.array(values, mask=rng.random(len(values)) < 0.05)

    columns = {
        "sk_id_curr": ids,
        "target": (rng.random(num_applicants) < 1 / (1 + np.exp(-log_odds))).astype(
            "int32"
        ),
        "name_contract_type": pa.array([*contract_type[:-1], "never seen in training"]),
        "ext_score_1": with_nulls(
            np.where(rng.random(num_applicants) < 0.03, np.nan, score)
        ),
        "days_birth": -rng.integers(7000, 25000, num_applicants),
        "days_employed": with_nulls(
            rng.choice([365243, *range(-9000, 0, 1000)], num_applicants)
        ),
        "amt_income_total": with_nulls(1000.0 * rng.integers(0, 200, num_applicants)),
        "amt_credit": with_nulls(1000.0 * rng.integers(1, 900, num_applicants)),
        "amt_annuity": with_nulls(100.0 * rng.integers(0, 300, num_applicants)),
        "amt_guarantee": pa.nulls(num_applicants, pa.float64()),
        "flag_mobile": np.ones(num_applicants, "int64"),
    }
    write(
        data_dir,
        "application_train",
        {name: c[:num_train] for name, c in columns.items()},
    )
    del columns["target"]
    write(
        data_dir,
        "application_test",
        {name: c[num_train:] for name, c in columns.items()},
    )

    num_rows = 3 * num_applicants
    applicant_idx = rng.integers(0, num_applicants, num_rows)

    def write_history(name: str, id_column: str, **extra_columns: object) -> None:
        write(
            data_dir,
            name,
            {
                id_column: np.arange(num_rows),
                "sk_id_curr": ids[applicant_idx],
                **extra_columns,
            },
        )

    def generate_amounts() -> pa.Array:
        return with_nulls(10.0 * rng.integers(0, 500, num_rows))

    write_history(
        "bureau",
        "sk_id_bureau",
        credit_type=with_nulls(rng.choice(["car", "Car", "home"], num_rows)),
        amt_credit_sum=generate_amounts(),
        amt_credit_sum_debt=generate_amounts(),
        amt_credit_sum_overdue=generate_amounts(),
    )
    write_history("previous_application", "sk_id_prev", amt_credit=generate_amounts())
    write_history(
        "pos_cash_balance",
        "sk_id_prev",
        sk_dpd=(30 * delinquency[applicant_idx]).astype("int64"),
    )
    write_history("installments_payments", "sk_id_prev", amt_payment=generate_amounts())
    write_history("credit_card_balance", "sk_id_prev", amt_balance=generate_amounts())
    saved_features = [
        "pos_sk_dpd",
        "ext_score_1",
        "name_contract_type_card",
        "name_contract_type_termloan",
        "name_contract_type_lease",
        "bureau_credit_type_Car",
    ]
    order = np.arange(1, len(saved_features) + 1, dtype="int32")
    write(data_dir, "saved_features", {"feature": saved_features, "list_order": order})
    return str(data_dir)


def true_log_odds(
    data_dir: str, applicant_ids: Iterable[int] | None, history: bool
) -> pd.DataFrame:
    """Return labels and the ``log_odds`` used by :func:`generate_dataset`, estimated from its tables.

    This is the oracle baseline: no model is expected to do better on these applicants.
    """
    df = read(data_dir, "application_train").set_index("sk_id_curr")
    df = df if applicant_ids is None else df.loc[list(applicant_ids)]
    delinquency = (
        read(data_dir, "pos_cash_balance").groupby("sk_id_curr").sk_dpd.mean() / 30
    )
    delinquency = delinquency.reindex(df.index).fillna(0.5) if history else 0.5
    score = df.ext_score_1.fillna(0.5)
    return df[["target"]].assign(
        log_odds=_log_odds(score, delinquency, df.name_contract_type)
    )


def oracle_auc(
    data_dir: str, applicant_ids: Iterable[int] | None = None, history: bool = False
) -> float:
    ground_truth = true_log_odds(data_dir, applicant_ids, history)
    return brute_force.auc(ground_truth.target, ground_truth.log_odds)


def saved_feature_matrix(
    data_dir: str, table_name: str, fit_on: Iterable[int]
) -> pd.DataFrame:
    """Compute the saved features for a synthetic table, with scaling fitted on the ``fit_on`` IDs."""
    pos = read(data_dir, "pos_cash_balance")
    bureau = read(data_dir, "bureau")
    is_car = bureau.credit_type == "Car"
    history = pd.DataFrame(
        {
            "pos_sk_dpd": pos.groupby("sk_id_curr").sk_dpd.mean(),
            "bureau_credit_type_Car": is_car.groupby(bureau.sk_id_curr).mean(),
        }
    )
    train_df, df = (
        read(data_dir, name)
        .set_index("sk_id_curr")
        .join(history)
        .fillna(dict.fromkeys(history, 0))
        for name in ("application_train", table_name)
    )
    numeric_columns = ["ext_score_1", *history]
    matrix = brute_force.impute_and_scale(
        train_df.loc[list(fit_on), numeric_columns], df[numeric_columns]
    ).assign(
        name_contract_type_card=df.name_contract_type == "card",
        name_contract_type_termloan=df.name_contract_type == "term loan",
        name_contract_type_lease=0,
    )
    return matrix.astype(float)
