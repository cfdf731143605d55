"""Extract the main text of web pages with a recurrent block classifier.

``blocks`` splits a page into leaf text blocks and ``features`` builds a feature vector for each.
``lstm`` is the bidirectional network over those vectors, ``examples`` generates its training data
from unlabelled pages, and ``main_text`` runs training and inference in Spark.
"""
