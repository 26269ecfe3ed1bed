"""Analyses of markets, categories, visits, ratings, audiences and neighbourhoods."""
