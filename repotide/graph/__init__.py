"""Graph algorithms over repositories and their contributors.

The graph stays bipartite throughout: messages pass from repositories to contributors and back, and are aggregated at
each step. A contributor to n repositories therefore adds n edges, rather than the O(n^2) of a repository projection.
"""
