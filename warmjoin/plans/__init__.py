"""Batch jobs.

A job takes a session and the folder of its input tables, and returns its result. A job that
stores outputs also takes ``out_dir``. Its settings are keyword arguments. The ``sql`` folder
states each exact result once more as plain SQL, which the tests hold the jobs to.
"""
