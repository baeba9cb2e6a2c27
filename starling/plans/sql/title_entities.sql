-- Each merged title with its ordered entity list, excluded labels included.
SELECT title, entities FROM tagged_titles
