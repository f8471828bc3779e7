from tests import brute
from tillbank.operators.rules import classify_entries, classify_tenders, rule_matches

TENDER_RULES = [
    (1, "cash", "^RECEBIMENTO DINHEIRO$", 0),
    (2, "voucher", "^.*VALE$", None),
    (3, "card.credit.nova", "^NOVA CR[EÉ]DITO$", 30),
    (4, "card.credit.orbi", "^ORBI(?!.*D[EÉ]BITO).*PARCELADO$", 60),
    (5, "custom", "^NOVA", 5),
    (6, None, "^NOVA CREDITO$", None),
]
ENTRY_RULES = [
    (1, "cash", "^DEP[OÓ]SITO DINHEIRO.*$", r"^\d+$"),
    (2, "instant", "^CRED TRANSF INSTANT(?!.*DEVOLVID).*$|^TED RECEBIDA.*$", r"^\d+$"),
    (3, "income", None, r"^\d+$"),
    (4, "outcome", None, r"^-\d+$"),
    (5, "other", "", r"^\d+$"),
]
# Tender names and narratives made up for the test, including odd spellings.
NAMES = ["RECEBIMENTO DINHEIRO", "NOVA CREDITO", "NOVA CRÉDITO", "NOVA CRÉDITO", "nova credito",
         "ORBI 3X PARCELADO", "ORBI DEBITO PARCELADO", "VALE", "MEAL VALE", "NOVA CREDITO ", "X\nVALE", ""]
ENTRIES = [("DEPÓSITO DINHEIRO AG 1", 100), ("DEPOSITO DINHEIRO", 5), ("DEPÓSITO DINHEIRO", -100), ("X", 0),
           ("CRED TRANSF INSTANT ANA", 10), ("CRED TRANSF INSTANT DEVOLVIDO", 10), ("TED RECEBIDA 1", 3), ("TARIFA", -1)]


def _rules(spark):
    return spark.createDataFrame(TENDER_RULES, "id long, type_id string, pattern string, payment_interval int")


def test_tender_rules_match_python_semantics(spark):
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = {r.name: (r.type_id, r.payment_interval) for r in classify_tenders(names, _rules(spark)).collect()}
    for n in NAMES:
        assert got[n] == brute.tender_class(n, TENDER_RULES), n
    # The last match gives the type; the term comes from the last match that has one.
    assert got["NOVA CREDITO"] == (None, 5)
    assert got["NOVA CRÉDITO"] == ("custom", 5)


def test_entry_rules_priority(spark):
    rules = spark.createDataFrame(ENTRY_RULES, "id long, type_id string, pattern string, value_pattern string")
    df = spark.createDataFrame([(i, n, v) for i, (n, v) in enumerate(ENTRIES)], "id long, name string, value long")
    got = {r.id: r.type_id for r in classify_entries(df, rules).collect()}
    for i, (n, v) in enumerate(ENTRIES):
        assert got[i] == brute.entry_class(n, v, ENTRY_RULES)[0], (n, v)
    assert got[2] == "outcome" and got[3] == "other"


def test_rule_matches_lists_every_matching_rule(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)], "id long, name string")
    pairs = {(r.tender_id, r.rule_id) for r in rule_matches(df, _rules(spark)).collect()}
    import re

    want = {(i, rid) for i, n in enumerate(NAMES) for rid, _, p, _ in TENDER_RULES if re.match(p, n)}
    assert pairs == want
