"""Analytical reports built on the fact table or directly on events.

Functions that take ``facts`` accept either the stored fact table or weighted facts from
:func:`spinmart.warehouse.star.build_weighted_songplays`.
"""
