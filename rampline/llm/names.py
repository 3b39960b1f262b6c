"""Person name data by script and gender, used to detect names and generate synthetic ones."""

from dataclasses import dataclass

FEMALE, MALE = "female", "male"

# Maps each honorific to its implied gender (None if gender-neutral).
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herrn Monsieur Señor Sr господин κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split()),
    **dict.fromkeys("السيدة الآنسة גברת श्रीमती सुश्री".split(), FEMALE),
    **dict.fromkeys("السيد אדון श्री".split(), MALE),
}


@dataclass(frozen=True)
class NameStyle:
    """Common names for one script and gender, plus the components for generating new ones.

    Names and endings are space-separated. A synthetic name consists of syllables and an ending.
    """

    script: str
    gender: str
    given: str
    family: str
    given_endings: str
    family_endings: str
    consonants: str
    vowels: str


_LATIN = {
    "family": "Baker Becker Castro Dubois Fischer Garcia Hughes Keller Lambert Moreau Navarro "
    "Novak Palmer Rossi Schmitt Walsh",
    "family_endings": "son ton berg mann rez mont",
    "consonants": "bdfgklmnprstv",
    "vowels": "aeiou",
}
_CYRILLIC = {"consonants": "бвгдзклмнпрст", "vowels": "аеиоу"}
_GREEK = {"consonants": "βγδκλμνπρτφχ", "vowels": "αειο"}
_ARABIC = {
    "family": "الحداد الخطيب الزهراني الشامي العتيبي القحطاني المصري النجار",
    "family_endings": "ني لاوي ري",
    "consonants": "بجحدرسفكلمن",
    "vowels": "اوي",
}
_HEBREW = {
    "family": "אזולאי ביטון דהן כהן לוי מזרחי פרידמן שפירא",
    "family_endings": "מן ברג ני",
    "consonants": "בגדזלמנסרש",
    "vowels": "וי",
}
_DEVANAGARI = {
    "family": "अग्रवाल गुप्ता जोशी पटेल मिश्रा यादव वर्मा शर्मा",
    "family_endings": "कर वाल निया",
    "consonants": "कगजतदनपमरलवस",
    "vowels": "ािीुेो",
}

STYLES = (
    NameStyle(
        "Latin",
        FEMALE,
        given="Alice Anna Barbara Camille Carmen Charlotte Chloé Claudia Elizabeth Emily Emma "
        "Fatima Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Maria María Marie Mary "
        "Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
        given_endings="na lia ra sette line",
        **_LATIN,
    ),
    NameStyle(
        "Latin",
        MALE,
        given="Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Lukas Matthew Michael Miguel Mohammed "
        "Pablo Paul Peter Pierre Raj Richard Robert Thomas William Wolfgang",
        given_endings="rio bert nard lius mund",
        **_LATIN,
    ),
    NameStyle(
        "Cyrillic",
        FEMALE,
        given="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        family="Волкова Зайцева Кузнецова Лебедева Морозова Новикова Орлова Соколова",
        given_endings="на лия ра слава",
        family_endings="нова рева кина ская",
        **_CYRILLIC,
    ),
    NameStyle(
        "Cyrillic",
        MALE,
        given="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        family="Волков Зайцев Кузнецов Лебедев Морозов Новиков Орлов Соколов",
        given_endings="мир слав лий дор",
        family_endings="нов рев кин ский",
        **_CYRILLIC,
    ),
    NameStyle(
        "Greek",
        FEMALE,
        given="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        family="Βλάχου Καραγιάννη Μακρή Νικολαΐδου Παπαδάκη Παπαδοπούλου",
        given_endings="νία λένη ρούλα",
        family_endings="πούλου δάκη λίδου",
        **_GREEK,
    ),
    NameStyle(
        "Greek",
        MALE,
        given="Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
        family="Βλάχος Καραγιάννης Μακρής Νικολαΐδης Παπαδάκης Παπαδόπουλος",
        given_endings="νιος λαος ρης",
        family_endings="πουλος δάκης λίδης",
        **_GREEK,
    ),
    NameStyle(
        "Arabic",
        FEMALE,
        given="خديجة زينب سارة سلمى عائشة فاطمة ليلى مريم",
        given_endings="رة لة مة",
        **_ARABIC,
    ),
    NameStyle(
        "Arabic",
        MALE,
        given="إبراهيم أحمد خالد طارق محمد محمود مصطفى يوسف",
        given_endings="ر د ل",
        **_ARABIC,
    ),
    NameStyle(
        "Hebrew",
        FEMALE,
        given="אסתר יעל לאה מרים נועה רבקה רחל שרה",
        given_endings="לה נית רה",
        **_HEBREW,
    ),
    NameStyle(
        "Hebrew",
        MALE,
        given="אברהם איתן דוד דניאל יוסף יעקב יצחק משה",
        given_endings="אל רון דב",
        **_HEBREW,
    ),
    NameStyle(
        "Devanagari",
        FEMALE,
        given="अनीता कविता गीता नेहा प्रिया मीरा राधा सुनीता",
        given_endings="ता लिका नी",
        **_DEVANAGARI,
    ),
    NameStyle(
        "Devanagari",
        MALE,
        given="अमित अर्जुन मोहन रमेश राजेश राहुल विकास सुरेश",
        given_endings="नेश राज दीप",
        **_DEVANAGARI,
    ),
)
