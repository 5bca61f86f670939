"""Column layouts of the source datasets supported by the built-in load jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Read settings for one source dataset: ordered column names, key column, header rows to skip and sheet."""

    name: str
    structure: tuple[str, ...]
    index_col: str
    skip_row: int
    sheet: str | None = None

    @property
    def columns(self) -> list[str]:
        """The lowercase column names used in stored tables."""
        return [name.lower() for name in self.structure]


# The company register.
REGISTER = Layout(
    "COMPANIES",
    (
        "BIN",
        "Full_Name_Kz",
        "Full_Name_Ru",
        "Registration_Date",
        "OKED_1",
        "Activity_Kz",
        "Activity_Ru",
        "OKED_2",
        "KRP",
        "KRP_Name_Kz",
        "KRP_Name_Ru",
        "KATO",
        "Settlement_Kz",
        "Settlement_Ru",
        "Legal_address",
        "Head_FIO",
    ),
    index_col="Full_Name_Ru",
    skip_row=4,
)

# The six lists of unreliable taxpayers.
TAXPAYER_LIST_LAYOUTS = (
    Layout(
        "PSEUDO_COMPANY",
        (
            "Num",
            "BIN",
            "RNN",
            "taxpayer_organization",
            "taxpayer_name",
            "owner_name",
            "owner_IIN",
            "owner_RNN",
            "court_decision",
            "illegal_activity_start_date",
        ),
        index_col="Num",
        skip_row=3,
    ),
    Layout(
        "WRONG_ADDRESS",
        (
            "Num",
            "BIN",
            "RNN",
            "taxpayer_organization",
            "taxpayer_name",
            "owner_name",
            "owner_IIN",
            "owner_RNN",
            "inspection_act_no",
            "inspection_date",
        ),
        index_col="Num",
        skip_row=3,
    ),
    Layout(
        "BANKRUPT",
        (
            "Num",
            "BIN",
            "RNN",
            "taxpayer_organization",
            "taxpayer_name",
            "owner_name",
            "owner_IIN",
            "owner_RNN",
            "court_decision",
            "court_decision_date",
        ),
        index_col="Num",
        skip_row=3,
    ),
    Layout(
        "INACTIVE",
        (
            "Num",
            "BIN",
            "RNN",
            "taxpayer_organization",
            "taxpayer_name",
            "owner_name",
            "owner_IIN",
            "owner_RNN",
            "order_no",
            "order_date",
        ),
        index_col="Num",
        skip_row=3,
    ),
    Layout(
        "INVALID_REGISTRATION",
        (
            "Num",
            "BIN",
            "RNN",
            "taxpayer_organization",
            "taxpayer_name",
            "owner_name",
            "owner_IIN",
            "owner_RNN",
            "court_decision_no",
            "court_decision_date",
        ),
        index_col="Num",
        skip_row=3,
    ),
    Layout(
        "VIOLATION_TAX_CODE",
        (
            "Num",
            "BIN",
            "RNN",
            "taxpayer_organization",
            "owner_name",
            "owner_IIN",
            "owner_RNN",
            "order_no",
            "order_date",
            "violation_type",
        ),
        index_col="Num",
        skip_row=3,
    ),
)

# The two tax arrears lists, for companies and individuals, are the first and second sheets of one workbook.
_DEBTOR_COLUMNS = (
    "Num",
    "region",
    "office_of_tax_enforcement",
    "OTE_ID",
    "BIN",
    "RNN",
    "taxpayer_organization_ru",
    "taxpayer_organization_kz",
    "last_name_kz",
    "first_name_kz",
    "middle_name_kz",
    "last_name_ru",
    "first_name_ru",
    "middle_name_ru",
    "owner_IIN",
    "owner_RNN",
    "owner_name_kz",
    "owner_name_ru",
    "economic_sector",
    "total_due",
    "sub_total_main",
    "sub_total_late_fee",
    "sub_total_fine",
)
ARREARS_LIST_LAYOUTS = (
    Layout("TAX_ARREARS_150", _DEBTOR_COLUMNS, index_col="Num", skip_row=6, sheet="0"),
    Layout("TAX_ARREARS_10", _DEBTOR_COLUMNS, index_col="Num", skip_row=6, sheet="1"),
)

# Reference code tables: activities, products, territories, the activity nomenclature, streets and units.
CLASSIFIER_LAYOUTS = (
    Layout("OKED", ("Code", "Name_Kaz", "Name_Rus"), index_col="Code", skip_row=3),
    Layout("KPVED", ("Code", "Name_Kaz", "Name_Rus"), index_col="Code", skip_row=3),
    Layout(
        "KATO",
        ("te", "ab", "cd", "ef", "hij", "k", "name_kaz", "name_rus", "nn"),
        index_col="te",
        skip_row=1,
    ),
    Layout("NVED", ("Code", "Name_Kaz", "Name_Rus"), index_col="Code", skip_row=3),
    Layout("KURK", ("Code", "Name_Rus", "Name_Kaz"), index_col="Code", skip_row=1),
    Layout("MKEIS", ("Code", "Name_Kaz", "Name_Rus"), index_col="Code", skip_row=4),
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        REGISTER,
        *TAXPAYER_LIST_LAYOUTS,
        *ARREARS_LIST_LAYOUTS,
        *CLASSIFIER_LAYOUTS,
    )
}
