"""Words as the operators count them: runs of anything but ASCII white space."""

WORD = r"[^\x20\x09-\x0D]+"
#: SQL expression: the number of words of column ``text``; null for a null text.
COUNT = r"size(regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0))"
