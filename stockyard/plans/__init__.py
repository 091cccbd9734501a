"""End-to-end jobs over a folder of landed provider tables.

Each job takes a session and the folder holding ``assets``, ``trades``,
``bar_pages``, ``profiles`` and ``statement_cells`` and returns a DataFrame;
the loading jobs also replace their bronze table.
"""
