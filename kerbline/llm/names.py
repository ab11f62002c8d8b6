"""Common personal names by script and gender, and a generator of similar surrogate names."""

import unicodedata
from random import Random

FEMALE_NAME = "female name"
MALE_NAME = "male name"
NEUTRAL_NAME = "neutral name"
FAMILY_NAME = "family name"

# Frequent names in lower case. Cyrillic and Greek family names are in their masculine form.
NAMES = {
    "LATIN": {
        FEMALE_NAME: "alice amelia anna barbara carmen charlotte claire elena elizabeth emily emma fatima hannah "
        "isabel jane jennifer julia laura linda lucia maria marie mary olivia patricia priya sarah sofia sophie susan",
        MALE_NAME: "ahmed antonio carlos charles daniel david george hans henry jacques james john jose joseph juan "
        "klaus louis luis michael miguel oliver paul peter pierre rahul richard robert stefan thomas william",
        NEUTRAL_NAME: "alex avery casey dominique jamie quinn riley robin sam",
        FAMILY_NAME: "anderson bernard brown davis dubois fernandez fischer garcia johnson jones lopez martinez meyer "
        "miller moreau patel rossi schmidt smith wagner walker weber williams wilson",
    },
    "CYRILLIC": {
        FEMALE_NAME: "анна екатерина елена ирина мария наталья ольга светлана татьяна",
        MALE_NAME: "александр алексей андрей владимир дмитрий иван михаил николай сергей",
        NEUTRAL_NAME: "валя женя саша",
        FAMILY_NAME: "васильев волков иванов кузнецов лебедев морозов петров попов смирнов соколов",
    },
    "GREEK": {
        FEMALE_NAME: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
        MALE_NAME: "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος χρήστος",
        NEUTRAL_NAME: "άλεξ νίκι",
        FAMILY_NAME: "αγγελόπουλος βλάχος γιαννόπουλος δημόπουλος παπαδόπουλος",
    },
}

# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys(
        [
            "Frau",
            "Madame",
            "Miss",
            "Mme",
            "Mrs",
            "Ms",
            "Señora",
            "Sra",
            "Госпожа",
            "Κυρία",
        ],
        FEMALE_NAME,
    ),
    **dict.fromkeys(
        ["Herr", "Monsieur", "Mr", "Señor", "Sir", "Sr", "Господин", "Κύριος"],
        MALE_NAME,
    ),
    **dict.fromkeys(["Dr", "Mx", "Prof"], NEUTRAL_NAME),
}

# Maps masculine family name endings to their feminine forms.
FEMININE_ENDINGS = {
    "ов": "ова",
    "ев": "ева",
    "ин": "ина",
    "ский": "ская",
    "όπουλος": "οπούλου",
    "ος": "ου",
}

# Consonants and vowels used to generate random syllables, by script.
_SYLLABLE_LETTERS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστ", "αειου"),
}

GIVEN_NAME_KINDS = {
    name: kind
    for by_kind in NAMES.values()
    for kind in (FEMALE_NAME, MALE_NAME, NEUTRAL_NAME)
    for name in by_kind[kind].split()
}


def get_unicode_script(char: str) -> str:
    """Return the first word of a character's Unicode name, such as ``LATIN`` or ``CJK``."""
    return unicodedata.name(char, "LATIN").split()[0]


def to_masculine(family_name: str) -> str:
    """Normalize a family name to its masculine form so that all family members get the same surrogate."""
    for masculine_ending, feminine_ending in FEMININE_ENDINGS.items():
        if family_name.endswith(feminine_ending):
            return family_name.removesuffix(feminine_ending) + masculine_ending
    return family_name


def to_feminine(family_name: str) -> str:
    """Convert a family name to its feminine form; the inverse of `to_masculine`."""
    for masculine_ending, feminine_ending in FEMININE_ENDINGS.items():
        if family_name.endswith(masculine_ending):
            return family_name.removesuffix(masculine_ending) + feminine_ending
    return family_name


def generate_surrogate_name(kind: str, name: str, rng: Random, syllables: int) -> str:
    """Generate a name of the same kind and script, falling back to Latin for unsupported scripts.

    Picks a name from `NAMES`. If ``syllables`` is nonzero, keeps only its gendered ending and prepends that many
    random syllables.
    """
    script = (
        get_unicode_script(name[0]) if get_unicode_script(name[0]) in NAMES else "LATIN"
    )
    base_name = rng.choice(NAMES[script][kind].split())
    if not syllables:
        return base_name
    consonants, vowels = _SYLLABLE_LETTERS[script]
    ending = base_name[
        max(
            (i for i in range(len(base_name) - 2) if base_name[i] in consonants),
            default=0,
        ) :
    ]
    return (
        "".join(rng.choice(consonants) + rng.choice(vowels) for _ in range(syllables))
        + ending
    )
