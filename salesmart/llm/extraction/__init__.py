"""Extract the main text of web pages by removing boilerplate repeated across each site.

`markup` splits a page into blocks and subtrees, and `templates` counts and removes them in Spark.
"""
