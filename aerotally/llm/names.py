"""Common personal names, used to detect names in text and to generate surrogates."""

from __future__ import annotations

# Given names and surnames, keyed by (kind, script). Surnames are in their masculine form.
NAMES = {
    ("female_name", "latin"): """
        Alice Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Hannah Isabel
        Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria María Marie Mary Nathalie
        Olivia Patricia Sarah Sophie Susan Ursula""",
    ("male_name", "latin"): """
        Andreas Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier
        John José Joseph Juan Klaus Luis Lukas Matthew Michael Miguel Nicolas Paul Peter Pierre
        Richard Robert Stefan Thomas William""",
    ("surname", "latin"): """
        Anderson Baker Becker Bernard Brown Clark Davis Dubois Durand Fernández Fischer García
        Harris Hoffmann Johnson Jones Laurent Lefebvre López Martínez Miller Moreau Müller Sánchez
        Schmidt Schneider Smith Taylor Wagner Walker Weber Wilson""",
    (
        "female_name",
        "cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "male_name",
        "cyrillic",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    (
        "surname",
        "cyrillic",
    ): "Волков Иванов Козлов Кузнецов Морозов Петров Попов Соколов",
    ("female_name", "greek"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    (
        "male_name",
        "greek",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ("surname", "greek"): "Αθανασίου Αντωνίου Βασιλείου Γεωργίου Νικολάου Οικονόμου",
}

# Syllables for generating synthetic names, keyed by script.
SYLLABLES = {
    "latin": "al bel cor dan el fer gal har jor kel lan mar nor ol per ros sil tar ul ver wil zan",
    "cyrillic": "ал бел вер гор дан зор кор лад мир нов ор пол рад свет тих ум фед яр",
    "greek": "αλ βαρ γαλ δωρ ευρ ζην θεμ καλ λαμ μελ νικ ολ παν ροδ σταυρ τιμ φιλ χρυσ",
}

# Honorifics that precede a name, keyed by the kind of given name they imply.
TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία",
    "male_name": "Mr Herr Monsieur Señor Sr господин κύριος",
    "given_name": "Dr Prof",
}

# Suffixes that mark the feminine form of a Russian surname.
FEMININE_SUFFIXES = "ова ева ёва ина ына ская"
