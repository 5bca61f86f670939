"""Expected layout of each published dataset: name, columns, key column, header rows to skip and sheet."""

from typing import NamedTuple


class Publication(NamedTuple):
    name: str
    columns: str
    index_col: str
    skip_row: int
    sheet: str | None = None

    @property
    def structure(self) -> list[str]:
        return self.columns.split()


_TAXPAYER_COLUMNS = (
    "num bin rnn taxpayer_organization taxpayer_name owner_name owner_iin owner_rnn"
)
_DEBTOR_COLUMNS = """num region office_of_tax_enforcement ote_id bin rnn taxpayer_organization_ru taxpayer_organization_kz
    last_name_kz first_name_kz middle_name_kz last_name_ru first_name_ru middle_name_ru owner_iin owner_rnn
    owner_name_kz owner_name_ru economic_sector total_due sub_total_main sub_total_late_fee sub_total_fine"""
_COMPANY_COLUMNS = """BIN Full_Name_Kz Full_Name_Ru Registration_Date OKED_1 Activity_Kz Activity_Ru OKED_2 KRP KRP_Name_Kz
    KRP_Name_Ru KATO Settlement_Kz Settlement_Ru Legal_address Head_FIO"""
_VIOLATION_COLUMNS = "num bin rnn taxpayer_organization owner_name owner_iin owner_rnn order_no order_date violation_type"

REGISTER = Publication("COMPANIES", _COMPANY_COLUMNS, "Full_Name_Ru", 4)
TAXPAYER_LISTS = (
    Publication(
        "PSEUDO_COMPANY",
        f"{_TAXPAYER_COLUMNS} court_decision illegal_activity_start_date",
        "num",
        3,
    ),
    Publication(
        "WRONG_ADDRESS",
        f"{_TAXPAYER_COLUMNS} inspection_act_no inspection_date",
        "num",
        3,
    ),
    Publication(
        "BANKRUPT", f"{_TAXPAYER_COLUMNS} court_decision court_decision_date", "num", 3
    ),
    Publication("INACTIVE", f"{_TAXPAYER_COLUMNS} order_no order_date", "num", 3),
    Publication(
        "INVALID_REGISTRATION",
        f"{_TAXPAYER_COLUMNS} court_decision_no court_decision_date",
        "num",
        3,
    ),
    Publication("VIOLATION_TAX_CODE", _VIOLATION_COLUMNS, "num", 3),
)
ARREARS_LISTS = (
    Publication("TAX_ARREARS_150", _DEBTOR_COLUMNS, "num", 6, "0"),
    Publication("TAX_ARREARS_10", _DEBTOR_COLUMNS, "num", 6, "1"),
)
CLASSIFIERS = (
    Publication("OKED", "code name_kaz name_rus", "code", 3),
    Publication("KPVED", "code name_kaz name_rus", "code", 3),
    Publication("NVED", "code name_kaz name_rus", "code", 3),
    Publication("MKEIS", "code name_kaz name_rus", "code", 4),
    Publication("KURK", "code name_rus name_kaz", "code", 1),
    Publication("KATO", "te ab cd ef hij k name_kaz name_rus nn", "te", 1),
)
