"""Named jobs.

Each job takes a session and the folder holding the raw tables, reads what it
needs, and returns a DataFrame.  Most are lazy.  Jobs that must write (exports,
catalog tables, rejected lines) or cache run at once; they write under the session's shared folder, see
:mod:`weblens.session`.
"""
