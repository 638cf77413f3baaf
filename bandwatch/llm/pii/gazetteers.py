"""Gazetteers (lookup lists) used by the PII labelers."""

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alexander Alice Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Camille Carlos Carmen
    Catherine Charles Christian Christopher Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma Francisco
    François George Hannah Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret Maria María Marie Mark
    Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe
    Pierre Richard Robert Sabine Sarah Sofía Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Adams Allen Anderson Baker Bauer Becker Bernard Brown Campbell Chen Clark Davis Díaz Doe Dubois Dupont Durand Evans
    Fernández Fischer Fournier Garcia García Girard Gómez González Harris Hernández Hoffmann Jackson Johnson Jones Khan
    Kim Koch Kumar Laurent Lee Lefebvre Leroy Lewis López Martin Martínez Meyer Miller Moore Moreau Moreno Müller Nelson
    Nguyen Patel Pérez Petit Ramírez Richter Roberts Robinson Rodríguez Roux Ruiz Sánchez Schmidt Schneider Schulz Singh
    Smith Taylor Thompson Torres Wagner Walker Wang Weber Williams Wilson Wright Zhang
""".split()

# Capitalised words that precede a name but are not part of it.
TITLES = "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Señor Señora".split()
SENTENCE_OPENERS = "The This That In On At By For From To With And But Ask Call Contact Hello Hi Thanks".split()

# Leading and trailing words that indicate the name of a place, organisation or document.
PLACE_NAME_PREFIXES = "New North South East West San Santa Saint Los Las Fort Lake Mount United General National".split()
ORGANISATION_SUFFIXES = """
    Agency Airport Association Avenue Bank Center Church College Commons Company Corporation Council County Foundation
    Group Hospital Hotel Inc Institute Library Licence License Ltd Museum Park Road School Society Street University
""".split()

STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Square Terrace Way".split()
MONTHS = "January February March April May June July August September October November December".split()

# Role-based (non-personal) mailboxes, common top-level domains, and file extensions that can be mistaken for TLDs.
ROLE_MAILBOXES = (
    "abuse admin info no-reply noreply postmaster root sales support webmaster".split()
)
TOP_LEVEL_DOMAINS = "com org net edu gov io info de fr es uk ch at be ca us eu".split()
FILE_EXTENSIONS = "png jpg jpeg gif svg webp css js json html".split()

# Major card network prefixes, common country calling codes, and toll-free prefixes.
CARD_PREFIXES = (
    "4 22 23 24 25 26 27 30 34 35 36 37 38 51 52 53 54 55 6011 62 64 65".split()
)
CALLING_CODES = "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 57 61 62 81 82 86 90 91".split()
TOLL_FREE_PREFIXES = "800 833 844 855 866 877 888".split()

# IPv4 prefixes that are not publicly routable.
PRIVATE_NETWORKS = [
    "0",
    "10",
    "127",
    "169.254",
    *[f"172.{octet}" for octet in range(16, 32)],
    "192.168",
    "255",
]

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}

# Preceding words that suggest a span is not PII, and trailing units that mark it as a quantity.
NON_PII_CUES = """
    build chapter doi invoice isbn item model order part product release serial sku ticket version
""".split()
UNITS = "bytes kb mb gb km kg ms px usd eur".split()
