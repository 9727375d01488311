-- Each side's identifiable starters, where the document lists all 22.
SELECT *,
       list_distinct([player FOR player IN if(at_home, startings[1:11], startings[12:22])
                      IF player <> 'placeholder']) AS starters
FROM ${team_results}
WHERE len(startings) = 22
