"""missive: Spark jobs for customer-correspondence triage and personal-data redaction.

Letters arrive as text or image files. They are registered, analysed (complaint verdict,
personal data, sender, category, subject, masked text) either by a user-supplied model or by
the built-in rule backend, and the answers are reshaped into typed gold reporting tables.
Every operator is a DataFrame -> DataFrame transformation that runs on a whole corpus.
"""

__version__ = "0.1.0"
