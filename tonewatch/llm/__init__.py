"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Executors must be able to import it: install
it there, pass it to ``spark-submit --py-files``, or call ``tonewatch.session.ship_library``.
"""
