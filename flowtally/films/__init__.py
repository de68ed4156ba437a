"""Queries over a property graph of users, movies and actors."""
