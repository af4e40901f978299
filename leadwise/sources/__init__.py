"""Readers and writers for ERP exports, uploaded workbooks, CSV, databases and job output."""
