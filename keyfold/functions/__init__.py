"""Column expressions shared by the operators; all run inside the JVM."""

from keyfold.functions.compare import diff_fields, rows_differ
from keyfold.functions.text import is_blank, is_untrimmed, normal_id, reason_codes

__all__ = ["diff_fields", "rows_differ", "is_blank", "is_untrimmed", "normal_id", "reason_codes"]
