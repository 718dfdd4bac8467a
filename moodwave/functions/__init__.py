"""Column-expression helpers: text forms, calendar, statistics, labels.

All helpers return JVM-side ``Column`` expressions so they stay inside
whole-stage code generation; only string similarity runs in Python.
"""
