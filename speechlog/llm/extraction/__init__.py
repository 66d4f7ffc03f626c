"""Extract the main text of web pages using shallow block features (Kohlschütter et al., 2010).

`blocks` parses a page into text blocks. `main_text` computes word count and link density features
for each block and its neighbours, and keeps the blocks that a decision tree classifies as content.
"""
