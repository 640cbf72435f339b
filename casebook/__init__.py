"""Spark jobs for court-clerk sentencing deliveries.

``sources`` read the input tables and delivery files, ``functions`` hold the
column expressions that clean names, ages, dates and charge text,
``operators`` are the DataFrame steps (numbering, charge parsing, label
filling, roll-ups, enrichment, cohorts, reports, audits, approximations),
``plans`` compose them into runnable jobs and ``streaming`` runs them over
deliveries as they arrive.
"""
