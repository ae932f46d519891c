"""Expressions for domain names and other strings. Trimming and case folding are ASCII-only."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DOMAIN_PLACEHOLDER = "%DOMAIN%"


def has_text(text: Column | str) -> Column:
    """Check for any character above U+0020. Null, tabs and NULs are blank; U+00A0 is not."""
    return F.isnotnull(text) & F.rlike(text, F.lit(r"[^\x00-\x20]"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normal_domain(domain: Column | str) -> Column:
    """Normalize a domain by trimming it, stripping trailing dots and lowercasing it."""
    trim_chars = "".join(map(chr, range(0x21)))
    return ascii_lower(F.rtrim(F.btrim(domain, F.lit(trim_chars)), F.lit(".")))


def extract_parent_domains(domain: Column | str) -> Column:
    """Extract parent domains, excluding the TLD: ``a.b.c.d`` yields ``b.c.d`` and ``c.d``."""
    labels = F.split(domain, r"\.")
    n_labels = F.size(labels)
    depths = F.when(n_labels > 2, F.sequence(n_labels - 1, F.lit(2)))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", domain, F.lit("."), -depth),
    )


def extract_linked_domain(text: Column | str) -> Column:
    """Extract the host of the first http or https URL in ``text``, or null if there is none."""
    return F.nullif(F.regexp_extract(text, r"https?://([A-Za-z0-9.-]+)", 1), F.lit(""))


def json_escape(text: Column | str) -> Column:
    """Escape ``text`` as a JSON string, without the surrounding quotes."""
    return F.regexp_extract(F.to_json(F.array(text)), r'(?s)\A\["(.*)"\]\z', 1)


def request_body(template: str, domain: Column | str) -> Column:
    """Strip newlines and insert the JSON-escaped domain literally at each template placeholder."""
    single_line = template.replace("\r", "").replace("\n", "")
    return F.replace(F.lit(single_line), F.lit(DOMAIN_PLACEHOLDER), json_escape(domain))
