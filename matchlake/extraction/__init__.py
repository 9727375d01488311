"""Extract structured rows from stored HTML pages.

Each page is parsed once, by ``selectors.extract``. That is the only step that runs in Python; cleaning,
validation and joins use native DataFrame operations.
"""
