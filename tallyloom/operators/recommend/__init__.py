"""Recommenders over a sparse rating matrix, stored as *cells*: (user_id, item_id, rating) rows. Missing cells are 0.

Items eligible for recommendation are *candidates*; a user's ratings of all other items form their *profile*.
"""
