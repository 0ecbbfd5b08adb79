SELECT $card_figures FROM students
