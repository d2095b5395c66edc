"""Rule-based analysis of letters: the built-in backend for the six questions.

The same questions a language model is asked (complaint or not, personal data, sender,
category, subject, masked text) are answered with lexicons and layout rules evaluated as
built-in Spark expressions, so the whole corpus is analysed in one scan with no Python
workers. The rules read English letters laid out as letterhead, date, recipient block,
subject line, body, closing and name; they are best effort, not anonymisation.

Intermediate results (lines, layout, body, sender, scores) are added as staged columns so
that each is computed once per letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.functions.letters import (SUBJECT_LINE, STREET_LINE, TOWN_LINE, first_match,
                                       with_layout)
from missive.functions.pii import EMAIL, PHONE, kind_of, mask_values, structured_matches

# Complaint categories, in tie-breaking order.
CATEGORIES = ["Product or service", "Wait time", "Delivery", "Personnel", "Online", "Continual",
              "Communication"]

# Cue phrases per category (case-insensitive regular expressions).
CATEGORY_CUES = {
    "Product or service": [r"defective", r"refund", r"stopped working", r"faulty", r"broken",
                           r"far below", r"poor quality", r"damaged", r"does not work"],
    "Wait time": [r"waited", r"queue", r"on hold", r"\w++ minutes", r"waiting",
                  r"hours? in the", r"delay(?:ed)? appointment"],
    "Delivery": [r"deliver", r"courier", r"parcel", r"package", r"wrong address", r"tracking",
                 r"shipment", r"arrived .{0,20}late"],
    "Personnel": [r"rude", r"staff", r"impolite", r"technician", r"refused to help", r"laughed",
                  r"unfriendly", r"employee"],
    "Online": [r"website", r"log ?in", r"online", r"\bapp\b", r"checkout", r"password",
               r"web ?page"],
    "Continual": [r"again", r"same (?:problem|fault)", r"fourth time", r"keeps coming back",
                  r"every month", r"repeatedly", r"recurring", r"third time"],
    "Communication": [r"repl(?:y|ied)", r"no-reply", r"emails", r"contradict", r"hotline",
                      r"messages", r"nobody answered", r"agents"],
}

# What people write when something went wrong, whatever it is about, in English, German, Spanish
# and French. Words that only name a topic (delivery, staff) decide the category, not the verdict.
COMPLAINT_CUES = [r"complain", r"unacceptable", r"disappoint", r"unhappy", r"dissatisf", r"frustrat",
                  r"annoy", r"terribl", r"\bawful", r"\bpoor(?:ly)?\b", r"\brude", r"impolite", r"unfriendly",
                  r"refund", r"compensat", r"defective", r"faulty", r"broken?\b", r"damaged", r"\bwrong\b",
                  r"stopped working", r"(?:not|n't|never) (?:work|arriv|receiv|repl|answer|respon|deliver|resolv|fix)",
                  r"no (?:repl|answer|respon|one|explanation)", r"nobody", r"refused", r"overcharged", r"\bfailed", r"\bcracks?\b|\bcracked",
                  r"(?:billed|charged) (?:me |us )?(?:double|twice)",
                  r"still (?:no|waiting|have not|haven't)", r"too (?:late|long|slow)", r"waited", r"on hold",
                  r"\blate\b", r"\blost (?:my|our|the)\b", r"\bfails?\b", r"\b(?:froze|crash)", r"charged (?:me |us )?twice",
                  r"without (?:any )?(?:explanation|warning|notice)", r"only (?:received )?automatic", r"far below",
                  r"expect (?:a|an|your) (?:\w+ )?(?:answer|reply|response|solution)", r"contradict", r"(?:same|this) (?:problem|fault|issue|trouble)", r"keeps? (?:happening|coming back)",
                  r"beschwer", r"reklamation", r"mangelhaft", r"enttäuscht", r"queja", r"reclamaci[oó]n",
                  r"defectuos", r"decepcionad", r"plainte", r"r[ée]clamation", r"d[ée]fectueu", r"d[ée][çc]u",
                  r"ne r[ée]pond jamais"]

# Phrases that name a trouble only to say that there was none, or to give thanks for its solution.
NO_COMPLAINT = (r"(?i)\b(?:never|not|nothing|no|without|nicht|nunca)\b(?:\s+\w+){0,2}\s+(?:disappoint|unhappy|dissatisf|frustrat|annoy"
                r"|wrong|broken|damaged|defective|faulty|late|complain)\w*"
                r"|\bthank(?:s| you)\b[^.!?\n]*")

ADDRESS_LINE = (r"^\d+[A-Za-z]?\s+[^\d,]+\b(?:Street|St|Road|Rd|Avenue|Ave|Drive|Dr|Court|Lane|"
                r"Row|Park|Plaza|Terrace|Way|Boulevard|Place|Square|Close|Crescent|Gardens|Hill|"
                r"Walk|Quay|Mews)\.?$")
NAME = r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)+"

SENDER_OUTPUT = ["address", "email", "name", "phone", "state", "town", "country", "zip_code",
                 "date_of_birth", "drivers_license", "card", "ssn"]


def _any_of(cues: list[str]) -> str:
    """A pattern for any of the cues. When all begin with a letter, other places are passed over at once."""
    first = "".join(sorted({cue[0] for cue in cues}))
    ahead = f"(?=[{first}])" if first.isalpha() else ""
    return f"(?i){ahead}(?:" + "|".join(f"(?:{c})" for c in cues) + ")"


def _cue_count(text: Column, cues: list[str]) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_any_of(cues))), F.lit(0))


def category_scores(text: Column) -> Column:
    return F.array(*[F.struct(_cue_count(text, CATEGORY_CUES[c]).alias("score"),
                              F.lit(-i).alias("order"), F.lit(c).alias("label"))
                     for i, c in enumerate(CATEGORIES)])


def with_body(letters: DataFrame, text: str = "text") -> DataFrame:
    """Layout columns plus ``_body``: the lines between salutation and closing."""
    return with_layout(letters, text).withColumn(
        "_body", F.array_join(F.col("_parts.body"), "\n"))


def with_scores(df: DataFrame) -> DataFrame:
    """``_scores``: cue hits per category over the body; ``_complaint``: the verdict."""
    df = df.withColumn("_scores", category_scores(F.col("_body")))
    best = F.array_max(F.col("_scores"))
    troubles = F.regexp_replace("_body", NO_COMPLAINT, " ")
    return (df.withColumn("_complaint", F.coalesce(troubles.rlike(_any_of(COMPLAINT_CUES)), F.lit(False)))
              .withColumn("_category", F.when(best["score"] > 0, best["label"])))


def classify_complaint(letters: DataFrame) -> DataFrame:
    """is_complaint: true where the body says that something went wrong; null for null text."""
    scored = with_scores(with_body(letters))
    return scored.select("document_id", F.when(F.col("text").isNotNull(), F.col("_complaint"))
                         .alias("is_complaint"))


def categorize_complaint(letters: DataFrame) -> DataFrame:
    """category: the label with the most cue hits, ties to the earlier label, null if none."""
    return with_scores(with_body(letters)).select("document_id", F.col("_category").alias("category"))


def with_subject(staged: DataFrame) -> DataFrame:
    """``_subject``: a Re:/Subject: line, else the whole first sentence of the body."""
    staged = staged.withColumn("_flat", F.array_join(F.filter(F.col("_parts.body"), lambda s: s != ""), " "))
    line = F.nullif(F.regexp_extract(F.col("text"), SUBJECT_LINE, 1), F.lit(""))
    sentence = F.nullif(F.regexp_extract(F.col("_flat"), r"^(.*?[.!?])(?:\s|$)", 1), F.lit(""))
    return staged.withColumn("_subject", F.coalesce(line, sentence, F.nullif(F.col("_flat"), F.lit(""))))


def extract_subject(letters: DataFrame) -> DataFrame:
    """The subject line of every letter, or what its body says first."""
    return with_subject(with_layout(letters)).select("document_id", F.col("_subject").alias("subject"))


def _labelled(text: Column, label: str, value: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"(?im)^\s*{label}\s*:\s*({value})\s*$", 1), F.lit(""))


def with_sender(letters: DataFrame, text: str = "text") -> DataFrame:
    """``_sender``: the sender's fields read from the letterhead, body and signature."""
    df = with_layout(letters, text)
    head = F.col("_parts.letterhead")
    # The sender's own lines come first, so that addresses named in the body don't win.
    df = df.withColumn("_town_line", first_match(head, TOWN_LINE)).withColumn(
        "_rest", F.array_join(F.concat(head, F.col("_parts.signature"), F.col("_parts.body")), "\n"))
    town_line, rest, t = F.col("_town_line"), F.col("_rest"), F.col(text)
    signature = F.filter(F.col("_parts.signature"), lambda s: s != "")
    signed = F.coalesce(F.try_element_at(signature, F.lit(1)), F.lit(""))
    country = F.try_element_at(F.filter(head, lambda s: (s != "") & (F.lower(s) != F.lower(signed)) & ~s.contains("@")
                                        & ~s.rlike(TOWN_LINE) & ~s.rlike(STREET_LINE) & ~s.rlike(r"\d")), F.lit(1))
    sender = F.struct(
        first_match(head, STREET_LINE).alias("address"),
        F.nullif(F.regexp_extract(rest, EMAIL, 0), F.lit("")).alias("email"),
        F.try_element_at(signature, F.lit(1)).alias("name"),
        F.nullif(F.regexp_extract(rest, rf"(?<![A-Za-z0-9]){PHONE}(?![A-Za-z0-9])", 0),
                 F.lit("")).alias("phone"),
        F.nullif(F.regexp_extract(town_line, TOWN_LINE, 2), F.lit("")).alias("state"),
        F.nullif(F.regexp_extract(town_line, TOWN_LINE, 1), F.lit("")).alias("town"),
        country.alias("country"),
        F.nullif(F.regexp_extract(town_line, TOWN_LINE, 3), F.lit("")).alias("zip_code"),
        _labelled(t, "Date of birth", r"[0-9./-]+").alias("date_of_birth"),
        _labelled(t, "Driver'?s licen[cs]e", r"[A-Z0-9-]+").alias("drivers_license"),
        _labelled(t, "Card", r"[0-9][0-9 -]*[0-9]").alias("card"),
        _labelled(t, "SSN", r"\d{3}-\d{2}-\d{4}").alias("ssn"),
        town_line.alias("town_line"))
    return df.withColumn("_sender", sender)


def extract_sender(letters: DataFrame) -> DataFrame:
    return with_sender(letters).select(
        "document_id", *[F.col(f"_sender.{c}").alias(c) for c in SENDER_OUTPUT])


def sender_values(sender: Column) -> Column:
    """The sender's personal values that are masked: street and town lines are two values."""
    fields = ["address", "town_line", "email", "name", "phone", "date_of_birth",
              "drivers_license", "card", "ssn"]
    return F.filter(F.array(*[sender[f] for f in fields]),
                    lambda v: v.isNotNull() & (F.length(v) > 0))


def mask_sender_pii(letters: DataFrame) -> DataFrame:
    """Each letter with only the sender's values masked to a first character and stars."""
    staged = with_sender(letters).withColumn("_values", sender_values(F.col("_sender")))
    return staged.select("document_id", mask_values(F.col("text"), F.col("_values"))
                         .alias("masked_text"))


def pii_found(text: Column, lines: Column, parts: Column) -> Column:
    """array<struct<kind, value>> of anyone's personal data in one letter (staged layout)."""
    addresses = F.filter(lines, lambda s: s.rlike(ADDRESS_LINE) | s.rlike(TOWN_LINE))
    salutation = F.regexp_extract(text, rf"(?m)^\s*Dear ({NAME})\s*[:,]", 1)
    names = F.filter(F.array(F.try_element_at(parts["recipient"], F.lit(1)), salutation,
                             F.try_element_at(F.filter(parts["signature"], lambda s: s != ""),
                                              F.lit(1))),
                     lambda v: F.coalesce(v.rlike(f"^{NAME}$"), F.lit(False)))
    def labelled_all(label, value):
        found = F.regexp_extract_all(text, F.lit(rf"(?im)^\s*{label}\s*:\s*({value})\s*$"), 1)
        return F.coalesce(found, F.array().cast("array<string>"))

    def tagged(values, kind):
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    return F.array_distinct(F.concat(
        tagged(addresses, "address"), tagged(names, "name"),
        tagged(labelled_all("Account", r"\d+"), "account"),
        tagged(labelled_all("Date of birth", r"[0-9./-]+"), "date_of_birth"),
        tagged(labelled_all("Driver'?s licen[cs]e", r"[A-Z0-9-]+"), "drivers_license"),
        F.transform(structured_matches(text),
                    lambda v: F.struct(kind_of(v).alias("kind"), v.alias("value")))))


def detect_pii(letters: DataFrame) -> DataFrame:
    """Anyone's addresses, emails, full names, accounts and phones, one row per value.

    Emails, phones, cards and SSNs come from the structured patterns; addresses are street
    and town lines; names are the recipient line, the salutation and the signature; birth
    dates, driving licences and accounts come from their labelled lines.
    """
    df = with_layout(letters)
    found = pii_found(F.col("text"), F.col("_lines"), F.col("_parts"))
    return (df.select("document_id", F.explode(found).alias("f"))
            .select("document_id", "f.kind", "f.value"))


def rule_answers(letters: DataFrame, tasks: list[str] | None = None) -> DataFrame:
    """The six answers of the rule backend as JSON text, one row per document and task.

    Keys follow the gold columns (is_complaint, category, subject, the sender fields), so the
    same resolvers publish gold tables from rule answers and from model answers.
    """
    staged = with_scores(with_sender(letters).withColumn(
        "_body", F.array_join(F.col("_parts.body"), "\n")))
    staged = with_subject(staged.withColumn("_values", sender_values(F.col("_sender"))))
    sender = F.struct(*[F.col(f"_sender.{c}").alias(c) for c in SENDER_OUTPUT])
    answers = {
        "classification": F.to_json(F.struct(F.col("_complaint").alias("is_complaint"))),
        "pii": F.to_json(pii_found(F.col("text"), F.col("_lines"), F.col("_parts"))),
        "sender": F.to_json(sender),
        "category": F.to_json(F.struct(F.col("_category").alias("category"))),
        "subject": F.to_json(F.struct(F.col("_subject").alias("subject"))),
        "mask": mask_values(F.col("text"), F.col("_values")),
    }
    chosen = [t for t in (tasks or list(answers)) if t in answers]
    pairs = F.array(*[F.struct(F.lit(t).alias("task"), answers[t].alias("response"))
                      for t in chosen])
    return (staged.filter(F.col("text").isNotNull())
            .select("document_id", F.inline(pairs)))


def sender_pii_words(ocr: DataFrame, page_images: DataFrame) -> DataFrame:
    """Recognised words that print the sender's personal data, on decodable scans.

    The text is rebuilt from the recognised words, the sender's values are read from it,
    and the recognised words whose letters and digits equal a word of those values are kept.
    """
    from missive.operators.ocr import EDGE_PUNCTUATION, explode_ocr_words, ocr_to_text

    decodable = page_images.filter(F.col("image.height") > 0).select("document_id")
    scans = ocr.join(decodable, "document_id", "left_semi")
    senders = with_sender(ocr_to_text(scans))
    values = senders.select("document_id", F.explode(sender_values(F.col("_sender"))).alias("v"))
    wanted = (values.select("document_id", F.explode(F.split("v", r"\s+")).alias("w"))
              .select("document_id", F.regexp_replace("w", EDGE_PUNCTUATION, "").alias("norm"))
              .filter(F.col("norm") != "").distinct())
    return (explode_ocr_words(scans)
            .withColumn("norm", F.regexp_replace("text", EDGE_PUNCTUATION, ""))
            .join(wanted, ["document_id", "norm"], "left_semi")
            .drop("norm"))


def sender_pii_tokens(ocr: DataFrame, page_images: DataFrame) -> DataFrame:
    """The sender's personal data as printed words per scanned letter, in reading order,
    trailing punctuation included (ready to be matched against recognised words)."""
    words = sender_pii_words(ocr, page_images)
    ordered = (words.groupBy("document_id")
               .agg(F.sort_array(F.collect_list(F.struct("page", "line", "word", "text"))).alias("w")))
    return ordered.select("document_id",
                          F.array_distinct(F.transform("w", lambda x: x["text"])).alias("tokens"))


def complaints_by_state_and_category(letters: DataFrame) -> DataFrame:
    """Letters found to be complaints, counted per sender state and complaint category.

    Verdict, category and sender are all read from the same row, so the only shuffle is
    the final aggregation of a few columns. Complaints are counted inside the aggregate and
    empty groups dropped after it: a filter on the verdict would be pushed below the staged
    projections and re-evaluate the whole analysis.
    """
    staged = with_scores(with_sender(letters).withColumn(
        "_body", F.array_join(F.col("_parts.body"), "\n")))
    counts = (staged.groupBy(F.col("_sender.state").alias("state"),
                             F.col("_category").alias("category"))
              .agg(F.count_if(F.col("_complaint")).alias("complaints")))
    return counts.filter(F.col("complaints") > 0)


AGREEMENT_FIELDS = ["is_complaint", "category", "name", "email", "phone", "state", "town",
                    "zip_code"]


def rule_backend_agreement(letters: DataFrame, model_view: DataFrame) -> DataFrame:
    """How often the rule backend agrees with the stored model answers, per field.

    ``model_view`` is ``missive.operators.gold.document_view`` of the answers. A field is
    compared on letters where both sides have a value; categories compare ignoring case
    and outer spaces. One join on the document id, then one small aggregation.
    """
    ours = with_scores(with_sender(letters).withColumn(
        "_body", F.array_join(F.col("_parts.body"), "\n")))
    ours = ours.select("document_id", F.col("_complaint").alias("is_complaint"),
                       F.col("_category").alias("category"),
                       *[F.col(f"_sender.{c}").alias(c) for c in AGREEMENT_FIELDS[2:]])
    theirs = model_view.select("document_id", "in_senders",
                               *[F.col(c).alias(f"m_{c}") for c in AGREEMENT_FIELDS])
    joined = ours.join(theirs, "document_id")

    def norm(c, field):
        value = F.col(c).cast("string")
        return F.lower(F.regexp_replace(value, r"^\s+|\s+$", "")) if field == "category" else value

    pairs = []
    for field in AGREEMENT_FIELDS:
        a, b = norm(field, field), norm(f"m_{field}", field)
        if field not in ("is_complaint", "category"):
            b = F.when(F.col("in_senders"), b)
        both = a.isNotNull() & b.isNotNull()
        pairs.append(F.struct(F.lit(field).alias("field"), both.alias("compared"),
                              (both & (a == b)).alias("agreed")))
    rows = joined.select(F.inline(F.array(*pairs)))
    return (rows.groupBy("field")
            .agg(F.count_if("compared").alias("compared"), F.count_if("agreed").alias("agreed"))
            .withColumn("agreement", F.col("agreed") / F.col("compared")))
