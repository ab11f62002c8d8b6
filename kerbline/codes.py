"""NYC reference data: boroughs, county spellings, registration states and plate types."""

from typing import NamedTuple


class Borough(NamedTuple):
    """A borough's identifiers in the five formats used by the source datasets."""

    code: str
    digit: str
    name: str
    slug: str
    letter: str


BOROUGHS = (
    Borough("NY", "1", "Manhattan", "manhattan", "M"),
    Borough("BX", "2", "Bronx", "bronx", "X"),
    Borough("K", "3", "Brooklyn", "brooklyn", "K"),
    Borough("Q", "4", "Queens", "queens", "Q"),
    Borough("R", "5", "Staten Island", "staten_island", "R"),
)

# Known raw values of the ticket county field, keyed by borough code. Case-sensitive.
COUNTY_SPELLINGS = {
    "NY": (
        "NY",
        "MN",
        "MAN",
        "NEW Y",
        "NEWY",
        "NYC",
        "MH",
        "MS",
        "N",
        "P",
        "PBX",
        "USA",
        "VINIS",
    ),
    "BX": ("BX", "BRONX", "Bronx"),
    "K": ("K", "BK", "Kings", "KINGS", "KING"),
    "Q": ("Q", "QN", "Qns", "QNS", "QU", "QUEEN", "QUEENS"),
    "R": ("R", "ST", "Rich", "RICH", "RICHM", "RC", "103"),
}

# County values known to be invalid, and an ambiguous value that only lenient cleaning maps to Brooklyn.
INVALID_COUNTY_CODES = ("A", "F", "ABX", "108", "00000")
AMBIGUOUS_BROOKLYN_CODE = "K   F"

# Valid codes for the states, provinces and other authorities that register vehicles.
REGISTRATION_STATES = """
    AB AK AL AR AZ BC CA CO CT DC DE DP FL FO GA GV HI IA ID IL IN KS KY LA MA MB MD ME MI MN MO MS MT MX
    NB NC ND NE NF NH NJ NM NS NT NV NY OH OK ON OR PA PE QB RI SC SD SK TN TX UT VA VT WA WI WV WY YT
""".split()

# Valid licence plate type codes.
PLATE_TYPES = """
    AGR AMB ARG ATD ATV AYG BOB BOT CBS CCK CHC CLG CMB CME CMH COM CSP DLR EDU FAR FPW GAC
    GFC GSC GSM HAC HAM HIF HIR HIS HOU HSM IRP ITP JCA JCL JSC JWV LMA LMB LMC LOC LTR LUA
    MCD MCL MED MOT NLM NYA NYC NYS OMF OML OMO OMR OMS OMT OMV ORC ORG PAS PHS PPH PSD RGC
    RGL SCL SNO SOS SPC SPO SRF SRN STA STG SUP THC TOW TRA TRC TRL USC USS VAS VPL WUG
""".split()

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

CITY_TIME_ZONE = "America/New_York"
