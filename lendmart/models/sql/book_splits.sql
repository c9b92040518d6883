-- Each book's split: the exact columns of the genre model.
SELECT book_id, genre,
       CASE WHEN genre IN ('Art', 'Biography', 'Education', 'Fiction', 'Health', 'History',
                           'Literature', 'Science', 'Technology', 'Travel')
            THEN if(book_id[-1] IN ('0', '5'), 'test', 'train')
            ELSE 'unlabelled' END AS split
FROM books
