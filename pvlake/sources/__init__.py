"""Inputs: wide exports, workbook cells and xlsx workbooks."""
